"""Column layouts and cleaning thresholds shared by every job.

The raw trip files of the lake drift over the years: columns change type,
case and order, some appear late, and some files carry extra columns.  Every
job conforms them to the target layout below before doing anything else.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 19 known raw trip columns, in output order, with the type each one is
# cast to on ingest.  Names are given in their usual source spelling; the
# conformed table uses the lower-cased names.
TARGET_COLUMNS: tuple[tuple[str, str], ...] = (
    ("VendorID", "bigint"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("RatecodeID", "double"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
)

KNOWN_COLUMNS: tuple[str, ...] = tuple(name.lower() for name, _ in TARGET_COLUMNS)
KNOWN_TYPES: dict[str, str] = {name.lower(): typ for name, typ in TARGET_COLUMNS}

# Columns without which a layout cannot be cleaned at all.
REQUIRED_COLUMNS: tuple[str, ...] = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "passenger_count",
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
SOURCE_FILE = "source_file"

# Columns the cleaning job appends, in order; year and month are the
# partition columns of the processed lake and always come last.
DERIVED_COLUMNS: tuple[str, ...] = ("trip_duration_minutes", "avg_speed_mph", "year", "month")
PARTITION_COLUMNS: tuple[str, ...] = ("year", "month")

# The eight analysis columns of the staging view.
STAGING_COLUMNS: tuple[str, ...] = (
    PICKUP,
    DROPOFF,
    "passenger_count",
    "trip_distance",
    "trip_duration_minutes",
    "avg_speed_mph",
    "year",
    "month",
)


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds of the cleaning filters (all bounds exclusive unless noted)."""

    max_duration_minutes: float = 1440.0  # a full day or more is a stuck meter
    max_distance_miles: float = 100.0
    max_passengers: float = 8.0  # inclusive upper bound
    fallback_first_year: int = 2020  # year window start when no file name holds a year


@dataclass(frozen=True)
class MartRules:
    """Thresholds used by the marts and the data tests."""

    high_speed_mph: float = 30.0  # strictly faster counts as a high-speed trip
    long_distance_miles: float = 10.0  # strictly longer counts as long distance


RULES = CleaningRules()
MART_RULES = MartRules()

# Serving types of the published marts, in column order; keys come first.
DAILY_SERVING = T.StructType(
    [
        T.StructField("trip_date", T.DateType()),
        T.StructField("total_trips", T.LongType()),
        T.StructField("avg_distance", T.DecimalType(10, 2)),
        T.StructField("avg_duration_minutes", T.DecimalType(10, 2)),
        T.StructField("avg_passengers", T.DecimalType(10, 2)),
        T.StructField("avg_speed", T.DecimalType(10, 2)),
        T.StructField("high_speed_trips", T.LongType()),
        T.StructField("long_distance_trips", T.LongType()),
        T.StructField("min_distance", T.DecimalType(10, 2)),
        T.StructField("max_distance", T.DecimalType(10, 2)),
        T.StructField("min_duration", T.DecimalType(10, 2)),
        T.StructField("max_duration", T.DecimalType(10, 2)),
    ]
)

HOURLY_SERVING = T.StructType(
    [
        T.StructField("pickup_hour", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("day_type", T.VarcharType(20)),
        T.StructField("trip_count", T.LongType()),
        T.StructField("avg_distance", T.DecimalType(10, 2)),
        T.StructField("avg_duration_minutes", T.DecimalType(10, 2)),
        T.StructField("avg_passengers", T.DecimalType(10, 2)),
    ]
)

MONTHLY_SERVING = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("total_trips", T.LongType()),
        T.StructField("avg_distance", T.DecimalType(10, 2)),
        T.StructField("avg_duration_minutes", T.DecimalType(10, 2)),
        T.StructField("avg_passengers", T.DecimalType(10, 2)),
        T.StructField("avg_speed_mph", T.DecimalType(10, 2)),
        T.StructField("total_miles_traveled", T.DecimalType(12, 2)),
        T.StructField("total_hours", T.DecimalType(12, 2)),
    ]
)

# Mart name -> (serving schema, primary key columns).
SERVING_TABLES: dict[str, tuple[T.StructType, tuple[str, ...]]] = {
    "daily_trip_summary": (DAILY_SERVING, ("trip_date",)),
    "hourly_trip_patterns": (HOURLY_SERVING, ("pickup_hour", "day_of_week")),
    "monthly_summary": (MONTHLY_SERVING, ("year", "month")),
}

MART_NAMES: tuple[str, ...] = tuple(SERVING_TABLES)
