"""Daily pickups per zone, four weeks ahead."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.config import PICKUP
from meterlake.session import reliable_checkpoint

AHEAD_DAYS = 28
# Each zone follows the mean of its last so many weeks, of the same weekday or of all days.
WEEKS = (4, 8, 13, 26, 52)


def candidate_forecasts(daily: DataFrame, grid: DataFrame, start: date) -> DataFrame:
    """``grid`` (zones and dates from ``start`` on) with one forecast for each way of averaging.

    Only trips before ``start`` are looked at; days without trips count as 0.
    """
    past = daily.where((F.col("trip_date") < F.lit(start)) & (F.col("trip_date") >= F.lit(start - timedelta(weeks=max(WEEKS)))))
    recent = lambda weeks: F.sum(F.when(F.col("trip_date") >= F.lit(start - timedelta(weeks=weeks)), F.col("trips")).otherwise(0))
    weekday = F.dayofweek("trip_date").alias("weekday")
    same_day = past.groupBy("pulocationid", weekday).agg(F.array(*(recent(w) / w for w in WEEKS)).alias("same_day"))
    any_day = past.groupBy("pulocationid").agg(F.array(*(recent(w) / (7 * w) for w in WEEKS)).alias("any_day"))
    none = F.array(*(F.lit(0.0) for _ in WEEKS))
    known = grid.withColumn("weekday", weekday).join(same_day, ["pulocationid", "weekday"], "left").join(any_day, "pulocationid", "left")
    return known.select("pulocationid", "trip_date", F.concat(F.coalesce("same_day", none), F.coalesce("any_day", none)).alias("candidates"))


def zone_demand_forecast(trips: DataFrame) -> DataFrame:
    """Forecast and actual pickups of every zone on each of the last 28 dates.

    The forecast knows only earlier trips.  Each zone gets the average that would
    have forecast its 28 days before those best.  Every zone has a row for every
    date, with or without trips; trips without a zone are left out.
    """
    day = F.to_date(PICKUP).alias("trip_date")
    daily = reliable_checkpoint(trips.where("pulocationid is not null").groupBy("pulocationid", day).agg(F.count("*").alias("trips")))
    last = trips.agg(F.max(F.to_date(PICKUP))).first()[0] or date(1970, 1, 1)
    start = last - timedelta(days=AHEAD_DAYS - 1)
    zones = daily.select("pulocationid").distinct()

    def judged(first: date) -> DataFrame:
        dates = F.sequence(F.lit(first), F.lit(first + timedelta(days=AHEAD_DAYS - 1)))
        grid = zones.withColumn("trip_date", F.explode(dates))
        found = candidate_forecasts(daily, grid, first).join(daily, ["pulocationid", "trip_date"], "left")
        return found.withColumn("actual_trips", F.coalesce("trips", F.lit(0))).drop("trips")

    error = lambda k: F.sum((F.col("actual_trips") - F.col("candidates")[k]) ** 2)
    errors = F.array(*(F.struct(error(k).alias("error"), F.lit(k).alias("k")) for k in range(2 * len(WEEKS))))
    best = judged(start - timedelta(days=AHEAD_DAYS)).groupBy("pulocationid").agg(F.array_min(errors)["k"].alias("k"))
    chosen = F.get("candidates", F.col("k")).alias("forecast_trips")
    return judged(start).join(best, "pulocationid").select("pulocationid", "trip_date", "actual_trips", chosen)
