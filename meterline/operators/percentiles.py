"""Grouped percentiles, exact and approximate.

Both are aggregates with a map-side partial step, so a hot group is reduced
inside every task before the shuffle. The exact one keeps one counter per
distinct value of a group, which stays small for fares in cents and
durations in seconds. The approximate one keeps a fixed-size summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Summary size of the approximate percentile: the rank error is at most
# n / accuracy, a tenth of the 1% the marts promise, while the per-group state
# stays small when there are millions of groups (months by location pairs).
APPROX_ACCURACY = 1_000


def _named(fractions: Sequence[float], names: Sequence[str] | None) -> list[str]:
    return list(names) if names else [f"p{round(f * 100)}" for f in fractions]


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Sequence[float],
    names: Sequence[str] | None = None,
    extra: Sequence = (),
) -> DataFrame:
    """Exact continuous percentiles of ``value`` per group, NULLs ignored.

    For n sorted values and fraction p the result is the value at position
    p * (n - 1), interpolated linearly between neighbours.
    """
    names = _named(fractions, names)
    stats = F.percentile(F.col(value).cast("double"), F.array(*[F.lit(f) for f in fractions]))
    out = df.groupBy(*keys).agg(stats.alias("_pcts"), *extra)
    return out.select(
        *keys,
        *[c for c in out.columns if c not in keys and c != "_pcts"],
        *[F.col("_pcts")[i].alias(n) for i, n in enumerate(names)],
    )


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Sequence[float],
    names: Sequence[str] | None = None,
    extra: Sequence = (),
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """Approximate percentiles per group; each result is one of the values.

    The rank error is at most about n / ``accuracy``.
    """
    names = _named(fractions, names)
    stats = F.percentile_approx(F.col(value), [float(f) for f in fractions], accuracy)
    out = df.groupBy(*keys).agg(stats.alias("_pcts"), *extra)
    return out.select(
        *keys,
        *[c for c in out.columns if c not in keys and c != "_pcts"],
        *[F.col("_pcts")[i].alias(n) for i, n in enumerate(names)],
    )


def percentile_over(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Sequence[float],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Every row with the exact percentiles of its whole key group, NULLs ignored.

    The same result as a percentile window over the group, computed as a
    grouped aggregate joined back on the keys, so no task ever holds a
    group's rows at once.
    """
    names = _named(fractions, names)
    per_group = exact_percentiles(df, keys, value, fractions, names)
    return df.join(per_group, [df[k].eqNullSafe(per_group[k]) for k in keys], "left").select(
        df["*"], *[per_group[n] for n in names]
    )
