"""Dashboard and time-series reports over the marts and processed trips.

Most reports read a mart, which is already one row per day, hour cell or
month, so their work is tiny whatever the size of the lake.  The reports
that read processed trips aggregate first (with partial aggregation) and only
then reshape, so nothing wider than a per-day or per-month table is ever
shuffled, sorted or windowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.config import PICKUP
from meterlake.functions import mean_half_away, mean_minutes_half_away, round_half_away, sum_half_away


def key_metrics(staged: DataFrame) -> DataFrame:
    """Headline row: trips, rounded mean distance and duration, first and last pickup."""
    return staged.agg(
        F.count(F.lit(1)).alias("total_trips"),
        mean_half_away("trip_distance").alias("avg_distance"),
        mean_minutes_half_away("trip_duration_minutes").alias("avg_duration"),
        F.min(PICKUP).alias("earliest_trip"),
        F.max(PICKUP).alias("latest_trip"),
    )


def available_years(monthly: DataFrame) -> DataFrame:
    """Distinct years of the monthly mart, ascending."""
    return monthly.select(F.col("year").cast("int").alias("year")).distinct().orderBy("year")


def hour_profile(hourly: DataFrame) -> DataFrame:
    """Trips per pickup hour; unweighted means of the hourly mart's rounded means."""
    return (
        hourly.groupBy("pickup_hour")
        .agg(
            F.sum("trip_count").cast("bigint").alias("total_trips"),
            mean_half_away("avg_distance").alias("avg_distance"),
            mean_half_away("avg_duration_minutes").alias("avg_duration"),
        )
        .orderBy("pickup_hour")
    )


def day_type_profile(hourly: DataFrame) -> DataFrame:
    """Raw trip totals per weekday/weekend type and pickup hour."""
    return (
        hourly.groupBy("day_type", "pickup_hour")
        .agg(F.sum("trip_count").cast("bigint").alias("total_trips"))
        .orderBy("day_type", "pickup_hour")
    )


def yearly_comparison(monthly: DataFrame) -> DataFrame:
    """Per year: trips, total miles (whole), unweighted means of the monthly rows."""
    return (
        monthly.groupBy("year")
        .agg(
            F.sum("total_trips").cast("bigint").alias("total_trips"),
            sum_half_away("total_miles_traveled", 0).alias("total_miles"),
            mean_half_away("avg_distance").alias("avg_distance"),
            mean_half_away("avg_duration_minutes").alias("avg_duration"),
        )
        .orderBy("year")
    )


def monthly_series(monthly: DataFrame) -> DataFrame:
    """Monthly chart series with the first day of each month as ``date``."""
    return monthly.select(
        "year",
        "month",
        "total_trips",
        "avg_distance",
        "avg_duration_minutes",
        "avg_speed_mph",
        "total_miles_traveled",
        F.make_date("year", "month", F.lit(1)).alias("date"),
    ).orderBy("year", "month")


DAILY_FOR_YEAR_COLUMNS = (
    "trip_date",
    "total_trips",
    "avg_distance",
    "avg_duration_minutes",
    "avg_speed",
    "high_speed_trips",
    "long_distance_trips",
)


def daily_for_year(daily: DataFrame, year: int | None = None) -> DataFrame:
    """One year's daily rows by date; by default the latest year with trips.

    The latest year is taken over the mart's own rows, one per calendar date, so the
    trips behind it are read once; an empty result is valid.
    """
    if year is not None:
        lo = F.make_date(F.lit(year), F.lit(1), F.lit(1))
        hi = F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
        rows = daily.where((F.col("trip_date") >= lo) & (F.col("trip_date") < hi))
    else:
        latest = F.max("trip_date").over(Window.partitionBy(F.lit(0)))
        rows = daily.withColumn("_latest", latest).where(F.year("trip_date") == F.year("_latest"))
    return rows.select(*DAILY_FOR_YEAR_COLUMNS).orderBy("trip_date")


def monthly_explorer(monthly: DataFrame) -> DataFrame:
    """The monthly mart relabelled for display, rounded to cents, newest first."""
    return monthly.select(
        F.col("year").alias("Year"),
        F.col("month").alias("Month"),
        F.col("total_trips").alias("Total Trips"),
        round_half_away("total_miles_traveled", 2).alias("Miles Traveled"),
        round_half_away("avg_distance", 2).alias("Avg Distance (mi)"),
        round_half_away("avg_duration_minutes", 2).alias("Avg Duration (min)"),
        round_half_away("avg_speed_mph", 2).alias("Avg Speed (mph)"),
    ).orderBy(F.col("Year").desc(), F.col("Month").desc())


def busiest_day_per_month(daily: DataFrame) -> DataFrame:
    """Each month's busiest pickup date(s), ties included.

    The window is partitioned by month over the daily mart, so each task sees
    at most 31 rows.
    """
    by_month = Window.partitionBy("year", "month")
    return (
        daily.select(
            F.year("trip_date").alias("year"),
            F.month("trip_date").alias("month"),
            "trip_date",
            "total_trips",
        )
        .withColumn("_top", F.max("total_trips").over(by_month))
        .where(F.col("total_trips") == F.col("_top"))
        .select("year", "month", "trip_date", "total_trips")
        .orderBy("year", "month", "trip_date")
    )


def month_over_month_growth(monthly: DataFrame) -> DataFrame:
    """Monthly trips against the calendar month just before (null when absent)."""
    cur = monthly.select("year", "month", "total_trips", (F.col("year") * 12 + F.col("month") - 1).alias("_idx"))
    prev = monthly.select(
        (F.col("year") * 12 + F.col("month")).alias("_next_idx"),
        F.col("total_trips").alias("prev_trips"),
    )
    joined = cur.join(prev, cur["_idx"] == prev["_next_idx"], "left")
    growth = F.when(
        F.col("prev_trips").isNotNull() & (F.col("prev_trips") != 0),
        (F.col("total_trips") - F.col("prev_trips")).cast("double") / F.col("prev_trips").cast("double") * F.lit(100.0),
    )
    return joined.select(
        "year", "month", "total_trips", F.col("prev_trips").cast("bigint").alias("prev_trips"), growth.alias("growth_pct")
    ).orderBy("year", "month")


def daily_trip_counts(processed: DataFrame) -> DataFrame:
    """Processed trips per pickup date."""
    return processed.groupBy(F.to_date(PICKUP).alias("trip_date")).agg(F.count(F.lit(1)).alias("trips"))


def rolling_7day_trips(processed: DataFrame) -> DataFrame:
    """Per pickup date: trips that day and over the seven calendar days ending that day.

    Each day's count is sent to itself and the six following days and summed
    there: one more small aggregate instead of a window, so no single task
    ever holds the whole calendar.
    """
    daily = daily_trip_counts(processed)
    spread = daily.select(
        "trip_date", "trips", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_ahead")
    ).select(F.date_add("trip_date", F.col("_ahead")).alias("_day"), "_ahead", "trips")
    return (
        spread.groupBy(F.col("_day").alias("trip_date"))
        .agg(
            F.sum(F.when(F.col("_ahead") == 0, F.col("trips"))).cast("bigint").alias("trips"),
            F.sum("trips").cast("bigint").alias("trips_7d"),
        )
        .where(F.col("trips").isNotNull())
        .orderBy("trip_date")
    )

