"""Data tests of the staging view and load checks of the marts.

All nine staging tests run as one aggregate over one scan: every test is a
conditional count, and the single result row is unpivoted into one row per
test.  Key checks group a mart by its key, which is small by construction.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.config import DROPOFF, PICKUP, SERVING_TABLES


@dataclass(frozen=True)
class Check:
    check_name: str  # 'not_null', 'range' or 'accepted_values'
    column_name: str
    severity: str  # 'error' or 'warn'
    lo: float | None = None
    hi: float | None = None

    def failures(self) -> Column:
        c = F.col(self.column_name)
        if self.check_name == "not_null":
            return F.count_if(c.isNull())
        if self.check_name == "range":
            return F.count_if(c.isNotNull() & ~c.between(F.lit(self.lo), F.lit(self.hi)))
        if self.check_name == "accepted_values":
            return F.count_if(c.isNotNull() & ~c.isin(*ACCEPTED_PASSENGERS))
        raise ValueError(self.check_name)


# Passenger counts the staging tests accept.
ACCEPTED_PASSENGERS: tuple[float, ...] = (1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0)

NOT_NULL_COLUMNS: tuple[str, ...] = (PICKUP, DROPOFF, "trip_distance", "trip_duration_minutes", "passenger_count")

# Ranges the staging tests warn about, both ends allowed.
RANGES: tuple[tuple[str, float, float], ...] = (
    ("trip_distance", 0.0, 100.0),
    ("trip_duration_minutes", 0.0, 1440.0),
    ("avg_speed_mph", 0.0, 100.0),
)

STAGING_SUITE: tuple[Check, ...] = (
    *(Check("not_null", c, "error") for c in NOT_NULL_COLUMNS),
    *(Check("range", c, "warn", lo, hi) for c, lo, hi in RANGES),
    Check("accepted_values", "passenger_count", "warn"),
)


class DataTestFailure(RuntimeError):
    """An error-level data test failed."""


def _status_col(failures: Column, severity: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(severity)


def _run(df: DataFrame, suite: Sequence[Check]) -> DataFrame:
    """One aggregate for every check, unpivoted into one row per check."""
    counts = df.agg(*[chk.failures().alias(f"_c{i}") for i, chk in enumerate(suite)])
    rows = [
        F.struct(
            F.lit(chk.check_name).alias("check_name"),
            F.lit(chk.column_name).alias("column_name"),
            F.lit(chk.severity).alias("severity"),
            F.lit(chk.lo).cast("double").alias("lo"),
            F.lit(chk.hi).cast("double").alias("hi"),
            F.col(f"_c{i}").cast("bigint").alias("failures"),
        )
        for i, chk in enumerate(suite)
    ]
    return counts.select(F.inline(F.array(*rows)))


def run_checks(staged: DataFrame, suite: Sequence[Check] = STAGING_SUITE) -> DataFrame:
    """All tests in one pass: check_name, column_name, severity, failures, status."""
    report = _run(staged, suite)
    return report.select(
        "check_name", "column_name", "severity", "failures", _status_col(F.col("failures"), F.col("severity")).alias("status")
    )


def enforce(report_rows: Sequence) -> None:
    """Raise when an error-level test failed; warnings pass."""
    failed = [r for r in report_rows if r["severity"] == "error" and r["failures"] > 0]
    if failed:
        names = ", ".join(f"{r['check_name']}({r['column_name']})={r['failures']}" for r in failed)
        raise DataTestFailure(f"error-level data tests failed: {names}")


def check_not_null(staged: DataFrame) -> DataFrame:
    """Nulls per required staging column (NaN is not null), with pass or error status."""
    suite = [c for c in STAGING_SUITE if c.check_name == "not_null"]
    return _run(staged, suite).select(
        "column_name", F.col("failures").alias("null_rows"), _status_col(F.col("failures"), F.lit("error")).alias("status")
    )


def check_range(staged: DataFrame) -> DataFrame:
    """Non-null staging values outside their inclusive ranges (NaN fails), with pass or warn status."""
    suite = [c for c in STAGING_SUITE if c.check_name == "range"]
    return _run(staged, suite).select(
        "column_name",
        F.col("lo").alias("min_value"),
        F.col("hi").alias("max_value"),
        F.col("failures").alias("failing_rows"),
        _status_col(F.col("failures"), F.lit("warn")).alias("status"),
    )


def check_values(staged: DataFrame) -> DataFrame:
    """Offending non-null passenger counts (not a whole number 1 to 8) with their rows."""
    p = F.col("passenger_count")
    return (
        staged.where(p.isNotNull() & ~p.isin(*ACCEPTED_PASSENGERS))
        .groupBy("passenger_count")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("passenger_count")
    )


def key_report(name: str, mart: DataFrame, keys: Sequence[str]) -> DataFrame:
    """duplicate_keys (distinct non-null keys on more than one row), null_keys, passed."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = mart.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null)
    return per_key.agg(
        F.count_if(~F.col("_null") & (F.col("_n") > 1)).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
    ).select(
        F.lit(name).alias("table_name"),
        "duplicate_keys",
        "null_keys",
        ((F.col("duplicate_keys") == 0) & (F.col("null_keys") == 0)).alias("passed"),
    )


def check_primary_key(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Serving-key check of every mart, one row each."""
    parts = [key_report(name, marts[name], SERVING_TABLES[name][1]) for name in marts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per mart."""
    parts = [m.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, m in marts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def trip_totals_agree(funnel: DataFrame, staged: DataFrame, marts: Mapping[str, DataFrame], headline: DataFrame) -> DataFrame:
    """One row reconciling trip totals: funnel, staging, the three marts, the headline.

    Each total is a one-row aggregate; the six rows are unioned and folded
    into one row, so no join is needed.
    """
    totals = [
        ("written", funnel.select(F.col("written").alias("v"))),
        ("staged", staged.agg(F.count(F.lit(1)).alias("v"))),
        ("daily", marts["daily_trip_summary"].agg(F.sum("total_trips").alias("v"))),
        ("hourly", marts["hourly_trip_patterns"].agg(F.sum("trip_count").alias("v"))),
        ("monthly", marts["monthly_summary"].agg(F.sum("total_trips").alias("v"))),
        ("headline", headline.select(F.col("total_trips").alias("v"))),
    ]
    rows = [df.select(F.lit(name).alias("k"), F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("v")) for name, df in totals]
    union = rows[0]
    for r in rows[1:]:
        union = union.unionByName(r)
    names = [name for name, _ in totals]
    folded = union.agg(*[F.max(F.when(F.col("k") == n, F.col("v"))).alias(n) for n in names])
    agree = F.lit(True)
    for n in names[1:]:
        agree = agree & (F.col(n) == F.col(names[0]))
    return folded.select(*names, F.coalesce(agree, F.lit(False)).alias("agree"))


SPEED_WARNING_MPH = 100.0  # upper bound of the staging speed range test


def speed_outlier_trips(staged: DataFrame, limit_mph: float = SPEED_WARNING_MPH) -> DataFrame:
    """Staged trips faster than the speed range allows (repeats kept): the warning's offenders."""
    return staged.where(F.col("avg_speed_mph") > F.lit(limit_mph)).select(
        PICKUP, DROPOFF, "trip_distance", "trip_duration_minutes", "avg_speed_mph"
    )
