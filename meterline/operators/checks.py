"""Data checks: failing-row queries and one report of failure counts.

A check is a relation that should be empty. The ``failing_*`` functions
return the offending rows; ``CheckReport`` counts failures of many checks
with as few passes over each table as possible: row-level conditions are
fused into one aggregate per table, and only uniqueness needs its own
grouped pass. Severity is 'warn' or 'error'; a check passes when it finds
nothing, and an error is meant to stop the writes that depend on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.operators.relational import bounded_broadcast

REPORT_COLUMNS = ("check_name", "failures", "severity", "status")


# Failing-row checks.

def failing_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def failing_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value of ``column`` that occurs more than once, with its count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def failing_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """One row per non-NULL value outside ``values``, with its count."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count("*").alias("n_records"))
    )


def failing_relationships(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent row with that ``field_name``."""
    keys = bounded_broadcast(
        parent.select(F.col(field_name).alias("_parent_key")).distinct(), bounded_by=parent
    )
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def failing_not_before(df: DataFrame, column: str, floor: str = "2018-01-01") -> DataFrame:
    """Rows whose ``column`` lies strictly before ``floor``."""
    return df.where(F.col(column) < F.lit(floor).cast("date"))


def failing_group_total(df: DataFrame, key: str, column: str) -> DataFrame:
    """Groups of ``key`` (NULL included) whose sum of ``column`` is below zero."""
    return (
        df.groupBy(key)
        .agg(F.sum(column).alias("total_amount"))
        .where(F.col("total_amount") < 0)
    )


def failing_predicate(df: DataFrame, bad: Column) -> DataFrame:
    """Rows for which ``bad`` holds; NULL does not fail."""
    return df.where(F.coalesce(bad, F.lit(False)))


def failing_positive(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is zero or negative."""
    return df.where(F.col(column) <= 0)


def failing_columns_differ(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows whose two columns are equal."""
    return df.where(F.col(a) == F.col(b))


# Failure-count report.

@dataclass
class CheckReport:
    """Collects checks over tables and reports failure counts per check.

    ``row_check`` adds a condition counted in the table's fused aggregate;
    ``distinct_check`` counts distinct non-NULL values matching a condition
    in the same aggregate; ``frame_check`` adds a check whose failures are
    the rows of a failing-row DataFrame.
    """

    severities: dict[str, str] = field(default_factory=dict)
    _fused: dict[int, tuple[DataFrame, list[tuple[str, Column]]]] = field(default_factory=dict)
    _frames: list[tuple[str, DataFrame]] = field(default_factory=list)
    _order: list[str] = field(default_factory=list)

    def _add(self, name: str, severity: str) -> None:
        self.severities[name] = severity
        self._order.append(name)

    def row_check(self, name: str, df: DataFrame, fails: Column, severity: str = "error") -> CheckReport:
        self._add(name, severity)
        self._fused.setdefault(id(df), (df, []))[1].append(
            (name, F.count_if(F.coalesce(fails, F.lit(False))))
        )
        return self

    def distinct_check(self, name: str, df: DataFrame, column: str, fails: Column,
                       severity: str = "error") -> CheckReport:
        self._add(name, severity)
        counted = F.count_distinct(F.when(F.coalesce(fails, F.lit(False)), F.col(column)))
        self._fused.setdefault(id(df), (df, []))[1].append((name, counted))
        return self

    def frame_check(self, name: str, failing: DataFrame, severity: str = "error") -> CheckReport:
        self._add(name, severity)
        self._frames.append((name, failing))
        return self

    def counts(self) -> DataFrame:
        """One row per check: ``check_name`` and ``failures``."""
        parts: list[DataFrame] = []
        for df, checks in self._fused.values():
            one_row = df.agg(*[c.alias(f"c{i}") for i, (_, c) in enumerate(checks)])
            pairs = ", ".join(f"'{name}', CAST(c{i} AS BIGINT)" for i, (name, _) in enumerate(checks))
            parts.append(one_row.selectExpr(f"stack({len(checks)}, {pairs}) AS (check_name, failures)"))
        for name, failing in self._frames:
            parts.append(
                failing.agg(F.count("*").cast("long").alias("failures")).select(
                    F.lit(name).alias("check_name"), "failures"
                )
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def report(self) -> DataFrame:
        """Failure counts with severity and a status of 'pass' or the severity."""
        severity = None
        for name, level in self.severities.items():
            cond = F.col("check_name") == name
            severity = F.when(cond, level) if severity is None else severity.when(cond, level)
        return self.counts().withColumn("severity", severity).withColumn(
            "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
        ).select(*REPORT_COLUMNS)


def has_errors(report_rows: Sequence) -> bool:
    """True when any collected report row has status 'error'."""
    return any(r["status"] == "error" for r in report_rows)
