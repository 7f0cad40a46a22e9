"""Reusable relational steps: dedup, tagged unions, role joins, ranking.

All of them compose DataFrame operations, so Catalyst plans them together
with the surrounding model.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest lookup table that may be broadcast to every task. A zone lookup has
# a few hundred rows; anything past this bound joins by shuffle instead.
BROADCAST_ROW_LIMIT = 100_000


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under a total ``order``.

    The ``row_number() == 1`` filter is planned as a window group limit, which
    Spark also applies inside each map task before the shuffle, so a hot key
    sends one row per task across the network instead of all of its rows.
    ``order`` must break every tie to make reruns keep the same row.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_rank_in_key", F.row_number().over(w))
        .where(F.col("_rank_in_key") == 1)
        .drop("_rank_in_key")
    )


def union_tagged(frames: Mapping[str, DataFrame], tag: str = "service_type") -> DataFrame:
    """UNION ALL of several frames, each row labelled with its frame's name."""
    tagged = [df.withColumn(tag, F.lit(name)) for name, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      bounded_by: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out large; a large table is left to a shuffle join. When
    ``df`` is derived from a table with at least as many rows (a projection or
    a ``distinct`` of it), pass that table as ``bounded_by`` to count it
    instead, which stops the scan early rather than running the derivation.
    """
    source = df if bounded_by is None else bounded_by
    if source.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_dimension_roles(
    fact: DataFrame,
    dim: DataFrame,
    dim_key: str,
    roles: Mapping[str, str],
    columns: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join one dimension once per role, naming its columns per role.

    ``roles`` maps a role prefix to the fact's key column, e.g.
    ``{"pickup": "pickup_locationid"}``; ``columns`` maps dimension columns to
    output suffixes, e.g. ``{"borough": "borough"}`` gives ``pickup_borough``.
    """
    out = fact
    for role, fact_key in roles.items():
        side = dim.select(
            F.col(dim_key).alias(f"_{role}_key"),
            *[F.col(c).alias(f"{role}_{suffix}") for c, suffix in columns.items()],
        )
        out = out.join(side, out[fact_key] == side[f"_{role}_key"], how).drop(f"_{role}_key")
    return out


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rn") -> DataFrame:
    """Number rows 1, 2, ... within each key group under ``order``."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def nth_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """Exactly the ``n``-th row of each group; groups with fewer rows vanish."""
    return number_rows(df, keys, order, "_nth").where(F.col("_nth") == n).drop("_nth")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``, planned as a take-ordered step."""
    return df.orderBy(*order).limit(k)
