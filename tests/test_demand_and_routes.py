"""Demand forecasts, routes between zones and column profiles."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from meterlake.operators import forecast, profiles, routes
from meterlake.plans.lake import TripLake

TRIPS = "pulocationid long, dolocationid long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"


def test_forecast_beats_repeating_the_last_four_weeks(spark, sf_small):
    trips = TripLake(spark, sf_small).processed.select("pulocationid", "tpep_pickup_datetime").cache()
    rows = forecast.zone_demand_forecast(trips).collect()
    last = max(r.trip_date for r in rows)
    zones = {r.pulocationid for r in rows}
    day = F.to_date("tpep_pickup_datetime")
    daily = {(z, d): n for z, d, n in trips.groupBy("pulocationid", day).count().collect()}
    assert {(r.pulocationid, r.trip_date) for r in rows} == {(z, last - timedelta(days=k)) for z in zones for k in range(28)}
    assert all(r.actual_trips == daily.get((r.pulocationid, r.trip_date), 0) for r in rows)
    assert all(r.forecast_trips >= 0 and math.isfinite(r.forecast_trips) for r in rows)
    error = lambda guess: sum((guess(r) - r.actual_trips) ** 2 for r in rows)
    assert error(lambda r: r.forecast_trips) < error(lambda r: daily.get((r.pulocationid, r.trip_date - timedelta(days=28)), 0))

    # Later trips change no forecast, as long as the zones and the last date stay.
    moved = trips.unionAll(trips.where(day > last - timedelta(days=28)))
    again = {(r.pulocationid, r.trip_date): r.forecast_trips for r in forecast.zone_demand_forecast(moved).collect()}
    assert again == {(r.pulocationid, r.trip_date): r.forecast_trips for r in rows}
    assert forecast.zone_demand_forecast(trips.limit(0)).count() == 0


def test_routes_equal_all_pairs_shortest_paths(spark):
    rng = random.Random(5)
    start = datetime(2024, 3, 1)
    trips = []
    for _ in range(120):
        a, b = rng.randrange(14), rng.randrange(14)
        if not (a < 7 <= b):  # no way from the lower half to the upper one
            trips.append((a, b, start, start + timedelta(seconds=rng.randrange(1, 9) * 60)))
    trips += [(1, 99, start, start + timedelta(seconds=1)), (99, 9, start, start + timedelta(seconds=1)), (None, 2, start, start + timedelta(seconds=1))]
    zones = spark.createDataFrame([(z, "Unknown" if z == 99 else "Town") for z in [*range(14), 99]], "location_id long, borough string")

    times = {}
    for a, b, t, u in trips:
        if a != b and a is not None and 99 not in (a, b):
            times.setdefault((a, b), []).append(int((u - t).total_seconds()))
    direct = {k: sorted(v)[(len(v) + 1) // 2 - 1] for k, v in times.items()}
    best = {k: (s, 1) for k, s in direct.items()}
    for via in range(14):
        for a in range(14):
            for b in range(14):
                if a != b and (a, via) in best and (via, b) in best:
                    way = tuple(map(sum, zip(best[a, via], best[via, b])))
                    best[a, b] = min(best.get((a, b), way), way)
    got = {(r[0], r[1]): tuple(r)[2:] for r in routes.fastest_zone_routes(spark.createDataFrame(trips, TRIPS), zones).collect()}
    assert got == {k: (direct.get(k), *way) for k, way in best.items()}
    assert routes.fastest_zone_routes(spark.createDataFrame([], TRIPS), zones).count() == 0


def test_profile_of_odd_values(spark):
    """Made-up values: both zeros, NaN, text that differs in a space only."""
    rows = [(0.0, "Y", 2**53 + 1, "f_2024-01-a.parquet"), (-0.0, "Y ", 2**53, "f_2024-02-a.parquet"), (float("nan"), None, None, "f_2024-02-a.parquet"), (None, "Y", 1, "misc_a.parquet")]
    df = spark.createDataFrame(rows, "x double, flag string, id long, source_file string")
    got = {(r.file_year, r.column_name): tuple(r)[2:] for r in profiles.profile_raw_columns(df).collect()}
    assert got[2024, "x"] == (3, 0, 1, 2, 0.0, 0.0)
    assert got[2024, "flag"] == (3, 1, 0, 2, None, None)
    assert got[2024, "id"] == (3, 1, 0, 2, float(2**53), float(2**53))
    assert got[None, "x"] == (1, 1, 0, 0, None, None)
    assert len(got) == 6


def test_profile_dates_are_not_numbers(spark):
    df = spark.createDataFrame([(date(2024, 1, 1), "f_2024-01-a.parquet")], "day date, source_file string")
    assert tuple(profiles.profile_raw_columns(df).first())[5:] == (1, None, None)


def test_profile_of_every_column_type(spark):
    """Made-up values: a column of each kind, with nulls, repeated rows and a column named like the year."""
    row = lambda n, name: (datetime(2024, 1, 1, 0, 0, 0, n), n, float("inf"), 0.5, n % 2 == 0, [n], 7, name)
    rows = [row(1, "f_2024-01-a.parquet"), row(1, "f_2024-01-a.parquet"), row(2, "f_2024-02-a.parquet"), (None,) * 7 + ("f_2024-02-a.parquet",), (None,) * 8]
    schema = "at timestamp_ntz, code int, fare double, share float, sent boolean, tags array<int>, file_year int, source_file string"
    df = spark.createDataFrame(rows, schema)
    got = {(r.file_year, r.column_name): tuple(r)[2:] for r in profiles.profile_raw_columns(df).collect()}
    inf = float("inf")
    ranges = {"at": (2, None, None), "code": (2, 1.0, 2.0), "fare": (1, inf, inf), "share": (1, None, None), "sent": (2, None, None), "tags": (2, None, None), "file_year": (1, 7.0, 7.0)}
    assert got == {(2024, c): (4, 1, 0, *r) for c, r in ranges.items()} | {(None, c): (1, 1, 0, 0, None, None) for c in ranges}
    assert profiles.profile_raw_columns(df.limit(0)).count() == 0


def test_profile_reads_the_year_once_per_row(spark, sf_tiny):
    plan = profiles.profile_raw_columns(TripLake(spark, sf_tiny).rows_read)._jdf.queryExecution().optimizedPlan().toString()
    after_pairs, before_pairs = plan.split("Generate inline")
    assert "substring_index" in before_pairs and "substring_index" not in after_pairs
