"""Boundary rows of the cleaning rules and the marts, worked out by hand.

The base trip is picked up 2024-01-07 10:00:00 (a Sunday), dropped off
30 minutes later, 5 miles, 1 passenger; each case changes one thing.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from meterlake.config import KNOWN_COLUMNS
from meterlake.operators import cleaning, marts, quality
from meterlake.sources.evolving import scan_evolving

BASE_PICKUP = dt.datetime(2024, 1, 7, 10, 0, 0)
SCHEMA = (
    "case string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "trip_distance double, passenger_count double"
)


def _row(case, pickup=BASE_PICKUP, dropoff=None, distance=5.0, passengers=1.0, minutes=30):
    if dropoff is None and pickup is not None:
        dropoff = pickup + dt.timedelta(minutes=minutes)
    return (case, pickup, dropoff, distance, passengers)


CASES = [
    _row("base"),
    _row("null_pickup", pickup=None, dropoff=BASE_PICKUP),
    ("null_dropoff", BASE_PICKUP, None, 5.0, 1.0),
    _row("null_distance", distance=None),
    _row("zero_distance", distance=0.0),
    _row("negative_distance", distance=-1.0),
    _row("nan_distance", distance=float("nan")),
    _row("distance_100", distance=100.0),
    _row("distance_99", distance=99.0),
    _row("distance_10", distance=10.0),
    _row("distance_15", distance=15.0),
    _row("dropoff_equal", minutes=0),
    _row("dropoff_before", minutes=-5),
    _row("exactly_24h", minutes=1440),
    _row("almost_24h", dropoff=BASE_PICKUP + dt.timedelta(hours=23, minutes=59, seconds=59)),
    _row("passengers_null", passengers=None),
    _row("passengers_0", passengers=0.0),
    _row("passengers_9", passengers=9.0),
    _row("passengers_8", passengers=8.0),
    _row("passengers_1_5", passengers=1.5),
    ("sub_second", dt.datetime(2024, 1, 7, 10, 0, 0, 900000), dt.datetime(2024, 1, 7, 10, 0, 1, 100000), 5.0, 1.0),
    ("month_edge", dt.datetime(2024, 1, 31, 23, 50), dt.datetime(2024, 2, 1, 0, 10), 5.0, 1.0),
    ("year_2001", dt.datetime(2001, 5, 1, 8, 0), dt.datetime(2001, 5, 1, 8, 30), 5.0, 1.0),
    ("year_2099", dt.datetime(2099, 5, 1, 8, 0), dt.datetime(2099, 5, 1, 8, 30), 5.0, 1.0),
    _row("base_twice"),
    _row("base_twice"),
]

REASONS = {
    "null_pickup": "missing_field",
    "null_dropoff": "missing_field",
    "null_distance": "missing_field",
    "zero_distance": "nonpositive_distance",
    "negative_distance": "nonpositive_distance",
    "nan_distance": "distance_too_large",
    "distance_100": "distance_too_large",
    "dropoff_equal": "bad_duration",
    "dropoff_before": "bad_duration",
    "exactly_24h": "bad_duration",
    "passengers_null": "bad_passengers",
    "passengers_0": "bad_passengers",
    "passengers_9": "bad_passengers",
}


@pytest.fixture(scope="module")
def trips(spark):
    return spark.createDataFrame(CASES, SCHEMA)


def _by_case(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["case"], []).append(r)
    return out


def test_reasons_without_window(trips):
    got = {r["case"]: r["reason"] for r in cleaning.classify(trips, None).collect()}
    for case, _ in [(c[0], None) for c in CASES]:
        assert got[case] == REASONS.get(case), case


def test_window_drops_far_years_only(trips):
    got = {r["case"]: r["reason"] for r in cleaning.classify(trips, (2022, 2024)).collect()}
    assert got["year_2001"] == "year_outside_window"
    assert got["year_2099"] == "year_outside_window"
    assert got["base"] is None


def test_kept_rows_and_derived_values(trips):
    kept = _by_case(cleaning.clean(trips, None))
    assert set(kept) == {c[0] for c in CASES} - set(REASONS)
    base = kept["base"][0]
    assert base["trip_duration_minutes"] == 30.0 and base["avg_speed_mph"] == 10.0
    assert (base["year"], base["month"]) == (2024, 1)
    assert kept["distance_99"][0]["avg_speed_mph"] == 198.0
    assert kept["distance_15"][0]["avg_speed_mph"] == 30.0
    assert kept["sub_second"][0]["trip_duration_minutes"] == pytest.approx(1 / 60)
    assert (kept["month_edge"][0]["year"], kept["month_edge"][0]["month"]) == (2024, 1)
    assert len(kept["base_twice"]) == 2
    assert kept["almost_24h"][0]["trip_duration_minutes"] == pytest.approx(1439 + 59 / 60)


def test_marts_counts_and_labels(trips):
    staged = cleaning.stage_trips(cleaning.clean(trips, None))
    hourly = {(r["pickup_hour"], r["day_of_week"]): r for r in marts.hourly_trip_patterns(staged).collect()}
    assert hourly[(10, 0)]["day_type"] == "Weekend"
    daily = {r["trip_date"]: r for r in marts.daily_trip_summary(staged).collect()}
    jan7 = daily[dt.date(2024, 1, 7)]
    # Fast trips: 99 miles (198 mph) and 5 miles in one second; 15 miles is exactly 30 mph and not fast.
    assert jan7["high_speed_trips"] == 2
    # Long trips: 99 and 15 miles; 10 miles is not long.
    assert jan7["long_distance_trips"] == 2


def test_checks_warn_on_speed_and_fractional_passengers(trips):
    staged = cleaning.stage_trips(cleaning.clean(trips, None))
    report = {(r["check_name"], r["column_name"]): r for r in quality.run_checks(staged).collect()}
    assert report[("range", "avg_speed_mph")]["status"] == "warn"
    assert report[("accepted_values", "passenger_count")]["failures"] == 1
    assert all(report[("not_null", c)]["status"] == "pass" for c in quality.NOT_NULL_COLUMNS)
    offenders = quality.check_values(staged).collect()
    assert [(r["passenger_count"], r["rows"]) for r in offenders] == [(1.5, 1)]


def test_mean_on_a_tie_rounds_away_from_zero(spark):
    # 29.89 miles over 14 trips is exactly 2.135 miles per trip.
    distances = [2.12] * 7 + [2.15] * 6 + [29.89 - 2.12 * 7 - 2.15 * 6]
    rows = [("d", BASE_PICKUP, BASE_PICKUP + dt.timedelta(minutes=10), round(d, 2), 1.0) for d in distances]
    staged = cleaning.stage_trips(cleaning.clean(spark.createDataFrame(rows, SCHEMA), None))
    assert math.isclose(sum(round(d, 2) for d in distances), 29.89)
    for parts in (1, 3, 7):
        row = marts.daily_trip_summary(staged.repartition(parts)).first()
        assert row["avg_distance"] == 2.14


def test_conformed_layouts_union_by_name(spark):
    current = spark.createDataFrame(
        [(1, BASE_PICKUP, BASE_PICKUP, 1.0, 2.0, "a.parquet")],
        "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, trip_distance double, source_file string",
    )
    legacy = spark.createDataFrame(
        [(BASE_PICKUP, BASE_PICKUP, 2, 3, 4.0, 1, "b.parquet")],
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, VendorID int, "
        "passenger_count bigint, Trip_Distance double, trip_type int, source_file string",
    )
    out = scan_evolving([current, legacy])
    assert out.columns == list(KNOWN_COLUMNS) + ["trip_type", "source_file"]
    types = dict(out.dtypes)
    assert types["vendorid"] == "bigint" and types["passenger_count"] == "double"
    rows = {r["source_file"]: r for r in out.collect()}
    assert rows["a.parquet"]["trip_type"] is None and rows["b.parquet"]["trip_type"] == 1
    assert rows["b.parquet"]["airport_fee"] is None and rows["b.parquet"]["passenger_count"] == 3.0


def test_name_collision_is_an_error(spark):
    from meterlake.sources.evolving import LayoutError, normalize_names

    df = spark.createDataFrame([(1, 2)], "`VendorID` int, `vendorid` int")
    with pytest.raises(LayoutError):
        normalize_names(df)


def test_missing_required_column_is_an_error(spark):
    from meterlake.sources.evolving import LayoutError, conform_layout

    df = spark.createDataFrame([(1.0,)], "trip_distance double")
    with pytest.raises(LayoutError):
        conform_layout(df)


def test_file_name_year_parsing(spark):
    from meterlake.functions import file_name_year

    names = ["fleet_trips_2022-07-a.parquet", "fleet_trips_latest-x.parquet", "misc_p00.parquet", "2021-01.parquet"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r["y"] for r in df.select(file_name_year("n").alias("y")).collect()]
    assert got == [2022, None, None, 2021]


def test_year_window_fallback(spark):
    from meterlake.sources.discovery import resolve_year_window

    listing = spark.createDataFrame([("misc.parquet",)], "file_name string")
    assert resolve_year_window(listing, 2024) == (2020, 2024)
    listing = spark.createDataFrame([("t_2021-01.parquet",), ("t_2023-05.parquet",)], "file_name string")
    assert resolve_year_window(listing, 2022) == (2021, 2023)


def test_empty_input_funnel_has_null_loss(spark):
    empty = spark.createDataFrame([], SCHEMA + ", source_file string")
    row = cleaning.cleaning_funnel(cleaning.classify(empty, None)).first()
    assert row["initial_rows"] == 0 and row["loss_pct"] is None


def test_stage_keeps_repeats(trips):
    staged = cleaning.stage_trips(cleaning.clean(trips, None))
    assert staged.where(F.col("trip_distance") == 5.0).count() >= 3
