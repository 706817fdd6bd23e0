"""The three marts built over staged trips.

Each mart is one grouped aggregate.  Group keys have low cardinality (days,
hour and weekday cells, months), so Spark's partial aggregation collapses
every task's rows into a handful of groups before the shuffle: the shuffle
carries at most tasks x groups rows however large the input, and a hot day or
hour cannot overload one reducer.

``avg2`` is the mean rounded half away from zero to two places; nulls are
skipped by means, minimums and maximums.  Means and totals are summed as
exact decimals, so a mean lying exactly on a rounding tie rounds the same
way however the partial sums were merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.config import MART_RULES, PICKUP, MartRules
from meterlake.operators import quality
from meterlake.functions import (
    day_of_week_sunday0,
    day_type,
    exact_seconds,
    exact_sum,
    mean_half_away,
    mean_minutes_half_away,
    ratio_half_away,
    speed_mean,
    speed_sum,
    sum_half_away,
)


def avg2(name: str) -> Column:
    """Aggregate: the exact mean of a column rounded half away from zero to 2 places."""
    return mean_half_away(name, 2)


def daily_trip_summary(staged: DataFrame, rules: MartRules = MART_RULES) -> DataFrame:
    """Per pickup date: trips, rounded means, fast and long trip counts and extremes. Newest first."""
    speed, dist, dur = F.col("avg_speed_mph"), F.col("trip_distance"), F.col("trip_duration_minutes")
    return (
        staged.groupBy(F.to_date(F.col(PICKUP)).alias("trip_date"))
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            avg2("trip_distance").alias("avg_distance"),
            mean_minutes_half_away("trip_duration_minutes").alias("avg_duration_minutes"),
            avg2("passenger_count").alias("avg_passengers"),
            speed_mean(speed_sum("avg_speed_mph"), F.count("avg_speed_mph")).alias("avg_speed"),
            F.count_if(speed > F.lit(rules.high_speed_mph)).alias("high_speed_trips"),
            F.count_if(dist > F.lit(rules.long_distance_miles)).alias("long_distance_trips"),
            F.min(dist).alias("min_distance"),
            F.max(dist).alias("max_distance"),
            F.min(dur).alias("min_duration"),
            F.max(dur).alias("max_duration"),
        )
        .orderBy(F.col("trip_date").desc())
    )


def hourly_trip_patterns(staged: DataFrame) -> DataFrame:
    """Per pickup hour and weekday (Sunday 0): trips and rounded means. By hour, then day."""
    dow = day_of_week_sunday0(PICKUP)
    return (
        staged.groupBy(
            F.hour(F.col(PICKUP)).cast("int").alias("pickup_hour"),
            dow.alias("day_of_week"),
        )
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            avg2("trip_distance").alias("avg_distance"),
            mean_minutes_half_away("trip_duration_minutes").alias("avg_duration_minutes"),
            avg2("passenger_count").alias("avg_passengers"),
        )
        .select(
            "pickup_hour",
            "day_of_week",
            day_type("day_of_week").alias("day_type"),
            "trip_count",
            "avg_distance",
            "avg_duration_minutes",
            "avg_passengers",
        )
        .orderBy("pickup_hour", "day_of_week")
    )


def monthly_summary(staged: DataFrame) -> DataFrame:
    """Per year and month: trips, rounded means, total miles and hours. Oldest first."""
    return (
        staged.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            avg2("trip_distance").alias("avg_distance"),
            mean_minutes_half_away("trip_duration_minutes").alias("avg_duration_minutes"),
            avg2("passenger_count").alias("avg_passengers"),
            speed_mean(speed_sum("avg_speed_mph"), F.count("avg_speed_mph")).alias("avg_speed_mph"),
            sum_half_away("trip_distance", 2).alias("total_miles_traveled"),
            ratio_half_away(exact_seconds("trip_duration_minutes"), F.lit(3600), 2).alias("total_hours"),
        )
        .orderBy("year", "month")
    )


def build_marts(staged: DataFrame) -> dict[str, DataFrame]:
    """The three marts by name."""
    return {
        "daily_trip_summary": daily_trip_summary(staged),
        "hourly_trip_patterns": hourly_trip_patterns(staged),
        "monthly_summary": monthly_summary(staged),
    }


# --- partial sums by date and hour, which all three marts add up ---------------


def measures() -> list[Column]:
    """Aggregates of staged trips that can be merged: counts, exact sums and extremes."""
    dist, dur, speed = F.col("trip_distance"), F.col("trip_duration_minutes"), F.col("avg_speed_mph")
    return [
        F.count(F.lit(1)).alias("total_trips"),
        exact_sum(dist).alias("s_distance"),
        exact_seconds(dur).alias("s_duration"),
        exact_sum("passenger_count").alias("s_passengers"),
        speed_sum(speed).alias("s_speed"),
        F.count(dist).alias("c_distance"),
        F.count(dur).alias("c_duration"),
        F.count("passenger_count").alias("c_passengers"),
        F.count(speed).alias("c_speed"),
        F.count_if(speed > F.lit(MART_RULES.high_speed_mph)).alias("high_speed_trips"),
        F.count_if(dist > F.lit(MART_RULES.long_distance_miles)).alias("long_distance_trips"),
        F.min(dist).alias("min_distance"),
        F.max(dist).alias("max_distance"),
        F.min(dur).alias("min_duration"),
        F.max(dur).alias("max_duration"),
    ]


def hour_cells(staged: DataFrame) -> DataFrame:
    """The measures of each pickup date and hour, and the failures of each data test there.

    One row for every hour with trips, however many trips there are.
    """
    checks = [chk.failures().alias(f"check_{i}") for i, chk in enumerate(quality.STAGING_SUITE)]
    hour = F.hour(PICKUP).cast("int").alias("pickup_hour")
    return staged.groupBy(F.to_date(PICKUP).alias("trip_date"), hour).agg(*measures(), *checks)


def add_up(cells: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge cells (or what they were merged into) that agree in ``keys``."""

    def merged(field: T.StructField) -> Column:
        kind = {"min_": F.min, "max_": F.max}.get(field.name[:4], F.sum)
        return kind(field.name).cast(field.dataType).alias(field.name)

    return cells.groupBy(*keys).agg(*(merged(f) for f in cells.schema if f.name not in ("trip_date", "pickup_hour")))


def finish_daily(sums: DataFrame) -> DataFrame:
    """The daily mart from the measures of each date, newest first."""
    return sums.select(
        "trip_date",
        "total_trips",
        *rounded_means(),
        speed_mean(F.col("s_speed"), F.col("c_speed")).alias("avg_speed"),
        "high_speed_trips",
        "long_distance_trips",
        "min_distance",
        "max_distance",
        "min_duration",
        "max_duration",
    ).orderBy(F.col("trip_date").desc())


def rounded_means() -> list[Column]:
    return [
        ratio_half_away(F.col("s_distance"), F.col("c_distance")).alias("avg_distance"),
        ratio_half_away(F.col("s_duration"), F.col("c_duration") * 60).alias("avg_duration_minutes"),
        ratio_half_away(F.col("s_passengers"), F.col("c_passengers")).alias("avg_passengers"),
    ]


def marts_from_cells(cells: DataFrame) -> dict[str, DataFrame]:
    """The three marts, with the rows and the order of their own functions."""
    daily = finish_daily(add_up(cells, "trip_date"))
    weekday = day_of_week_sunday0("trip_date").alias("day_of_week")
    hourly = add_up(cells, "pickup_hour", weekday).select(
        "pickup_hour",
        "day_of_week",
        day_type("day_of_week").alias("day_type"),
        F.col("total_trips").alias("trip_count"),
        *rounded_means(),
    ).orderBy("pickup_hour", "day_of_week")
    monthly = add_up(cells, F.year("trip_date").alias("year"), F.month("trip_date").alias("month")).select(
        "year",
        "month",
        "total_trips",
        *rounded_means(),
        speed_mean(F.col("s_speed"), F.col("c_speed")).alias("avg_speed_mph"),
        F.round("s_distance", 2).cast("double").alias("total_miles_traveled"),
        ratio_half_away(F.col("s_duration"), F.lit(3600)).alias("total_hours"),
    ).orderBy("year", "month")
    return {"daily_trip_summary": daily, "hourly_trip_patterns": hourly, "monthly_summary": monthly}


def checks_from_cells(cells: DataFrame) -> list:
    """The nine data-test rows, added up over all cells."""
    names = [f"check_{i}" for i in range(len(quality.STAGING_SUITE))]
    row = cells.agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names)).first()
    return [
        {"check_name": chk.check_name, "column_name": chk.column_name, "severity": chk.severity,
         "failures": int(row[n]), "status": chk.severity if row[n] else "pass"}
        for n, chk in zip(names, quality.STAGING_SUITE)
    ]
