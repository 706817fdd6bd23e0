"""Row rules of the cleaning job, as DataFrame transforms.

The job keeps a trip when its pickup, dropoff and distance are present and the
distance is positive (the *required* rules), when its whole-second duration
is strictly between 0 and 1440 minutes, its distance below 100 miles and its
passenger count in (0, 8] (the *quality* rules), and when its pickup year lies
in the run's year window.  Nothing is deduplicated and no fare is checked.

All rules are plain column predicates, so Spark merges them into one filter,
pushes the null, distance, passenger and pickup-range parts into the Parquet
scan, and runs the rest inside one generated stage without a shuffle.

NaN distances follow Spark's ordering (NaN is larger than every number): they
pass ``> 0`` and fail ``< 100``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.config import DROPOFF, PICKUP, RULES, STAGING_COLUMNS, CleaningRules
from meterlake.functions import duration_minutes, ratio_half_away, year_start

DURATION = "trip_duration_minutes"
SPEED = "avg_speed_mph"
REASON = "reason"

# Rejection reasons, in the order the rules are tried.
REASONS: tuple[str, ...] = (
    "missing_field",
    "nonpositive_distance",
    "bad_duration",
    "distance_too_large",
    "bad_passengers",
    "year_outside_window",
)
REQUIRED_REASONS: tuple[str, ...] = REASONS[:2]


def _c(name: str) -> Column:
    return F.col(name)


def required_predicate() -> Column:
    """Pickup, dropoff and distance present, distance above zero."""
    return (
        _c(PICKUP).isNotNull()
        & _c(DROPOFF).isNotNull()
        & _c("trip_distance").isNotNull()
        & (_c("trip_distance") > 0)
    )


def duration_predicate(rules: CleaningRules = RULES) -> Column:
    """Duration strictly between 0 and the maximum minutes."""
    return (_c(DURATION) > 0) & (_c(DURATION) < F.lit(rules.max_duration_minutes))


def distance_predicate(rules: CleaningRules = RULES) -> Column:
    """Distance below the maximum miles (NaN fails)."""
    return _c("trip_distance") < F.lit(rules.max_distance_miles)


def passenger_predicate(rules: CleaningRules = RULES) -> Column:
    """Passenger count present and in (0, maximum]."""
    p = _c("passenger_count")
    return p.isNotNull() & (p > 0) & (p <= F.lit(rules.max_passengers))


def quality_predicate(rules: CleaningRules = RULES) -> Column:
    """Duration, distance and passenger rules together."""
    return duration_predicate(rules) & distance_predicate(rules) & passenger_predicate(rules)


def window_predicate(lo: int, hi: int) -> Column:
    """Pickup year in [lo, hi], written as a half-open timestamp range.

    A bare range on the pickup column is pushed into the Parquet scan, where
    ``year(pickup) BETWEEN lo AND hi`` would not be.
    """
    return (_c(PICKUP) >= year_start(lo)) & (_c(PICKUP) < year_start(hi + 1))


def derive_duration(df: DataFrame) -> DataFrame:
    """Add ``trip_duration_minutes``: whole-second dropoff minus pickup, in minutes."""
    return df.withColumn(DURATION, duration_minutes(PICKUP, DROPOFF))


def filter_required(df: DataFrame) -> DataFrame:
    """Keep rows passing the required-field rules."""
    return df.where(required_predicate())


def filter_quality(df: DataFrame, rules: CleaningRules = RULES) -> DataFrame:
    """Quality rules; ``df`` must already carry ``trip_duration_minutes``."""
    return df.where(quality_predicate(rules))


def filter_year_window(df: DataFrame, lo: int, hi: int) -> DataFrame:
    """Keep rows whose pickup year lies in [lo, hi]."""
    return df.where(window_predicate(lo, hi))


def derive_speed_and_partitions(df: DataFrame) -> DataFrame:
    """Add ``avg_speed_mph`` (0 for a non-positive duration), then pickup ``year`` and ``month``."""
    speed = F.when(_c(DURATION) > 0, _c("trip_distance") / (_c(DURATION) / F.lit(60.0))).otherwise(F.lit(0.0))
    return df.withColumns(
        {
            SPEED: speed,
            "year": F.year(_c(PICKUP)).cast("int"),
            "month": F.month(_c(PICKUP)).cast("int"),
        }
    )


def rejection_reason(window: tuple[int, int] | None, rules: CleaningRules = RULES) -> Column:
    """The first rule a row fails, or null for a row the job keeps.

    ``df`` must carry ``trip_duration_minutes``.  A null duration counts as a
    bad duration; a null or NaN passenger count as bad passengers.
    """
    d = _c(DURATION)
    missing = _c(PICKUP).isNull() | _c(DROPOFF).isNull() | _c("trip_distance").isNull()
    reason = (
        F.when(missing, F.lit(REASONS[0]))
        .when(~(_c("trip_distance") > 0), F.lit(REASONS[1]))
        .when(~F.coalesce(duration_predicate(rules), F.lit(False)) | d.isNull(), F.lit(REASONS[2]))
        .when(~distance_predicate(rules), F.lit(REASONS[3]))
        .when(~passenger_predicate(rules), F.lit(REASONS[4]))
    )
    if window is not None:
        reason = reason.when(~window_predicate(*window), F.lit(REASONS[5]))
    return reason


def classify(conformed: DataFrame, window: tuple[int, int] | None, rules: CleaningRules = RULES) -> DataFrame:
    """Conformed rows with their duration and ``reason`` (null when kept)."""
    timed = derive_duration(conformed)
    return timed.withColumn(REASON, rejection_reason(window, rules))


def clean(conformed: DataFrame, window: tuple[int, int] | None, rules: CleaningRules = RULES) -> DataFrame:
    """The processed trips: every rule applied, speed and partitions derived.

    One row per kept input row; exact repeats stay.
    """
    timed = derive_duration(conformed)
    kept = filter_quality(filter_required(timed), rules)
    if window is not None:
        kept = filter_year_window(kept, *window)
    return derive_speed_and_partitions(kept)


def quarantine(classified: DataFrame) -> DataFrame:
    """Rows the job drops, with their conformed columns and first failing rule."""
    data_columns = [c for c in classified.columns if c not in (DURATION, REASON)]
    return classified.where(_c(REASON).isNotNull()).select(*data_columns, REASON)


def stage_trips(processed: DataFrame) -> DataFrame:
    """The staging view: eight analysis columns of trips with positive duration and distance."""
    return processed.where((_c(DURATION) > 0) & (_c("trip_distance") > 0)).select(*STAGING_COLUMNS)


def funnel_metrics(reason: Column) -> list[Column]:
    """Aggregates of the cleaning funnel over classified rows (one pass)."""
    passes_required = reason.isNull() | ~reason.isin(*REQUIRED_REASONS)
    return [
        F.count(F.lit(1)).alias("initial_rows"),
        F.count_if(passes_required).alias("after_required"),
        F.count_if(reason.isNull()).alias("after_quality"),
    ]


def funnel_row(files_processed: Column, initial: Column, after_required: Column, after_quality: Column, written: Column) -> list[Column]:
    """The cleaning funnel's output columns from its counts."""
    lost = ((initial - after_quality) * F.lit(100)).cast("decimal(24,0)")
    loss = ratio_half_away(lost, initial, 2)
    return [
        files_processed.cast("bigint").alias("files_processed"),
        initial.cast("bigint").alias("initial_rows"),
        after_required.cast("bigint").alias("after_required"),
        after_quality.cast("bigint").alias("after_quality"),
        written.cast("bigint").alias("written"),
        (initial - after_required).cast("bigint").alias("removed_required"),
        (after_required - after_quality).cast("bigint").alias("removed_quality"),
        loss.alias("loss_pct"),
    ]


def cleaning_funnel(classified: DataFrame) -> DataFrame:
    """One-row run summary computed in a single aggregate over the classified rows.

    ``files_processed`` counts the distinct files that contributed rows.
    """
    counts = classified.agg(
        F.count_distinct(_c("source_file")).alias("files"),
        *funnel_metrics(_c(REASON)),
    )
    return counts.select(
        *funnel_row(
            _c("files"), _c("initial_rows"), _c("after_required"), _c("after_quality"), _c("after_quality")
        )
    )
