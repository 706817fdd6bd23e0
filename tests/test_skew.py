"""Hot keys: one zone, one day and one repeated row each hold about a third of the rows."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterlake.operators import audit, sketches, zones

N = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    ids = spark.range(N).repartition(8)
    hot = F.col("id") % 3 == 0
    trips = ids.select(
        F.when(hot, F.lit(88)).otherwise(F.col("id") % 250 + 1).cast("bigint").alias("pulocationid"),
        F.when(hot, F.lit(132)).otherwise(F.col("id") % 97).cast("bigint").alias("dolocationid"),
        F.when(hot, F.lit("2024-03-05 08:00:00"))
        .otherwise(F.concat(F.lit("2024-03-"), F.lpad(((F.col("id") % 27) + 1).cast("string"), 2, "0"), F.lit(" 10:00:00")))
        .cast("timestamp_ntz")
        .alias("tpep_pickup_datetime"),
        F.when(hot, F.lit(12.5)).otherwise(((F.col("id") * 37) % 1400 + 1) / 60.0).alias("trip_duration_minutes"),
        F.lit("hot.parquet").alias("source_file"),
    )
    df = trips.cache()
    yield df
    df.unpersist()


def test_zone_hourly_load_is_exact_for_the_hot_zone(skewed):
    rows = skewed.select("pulocationid", F.hour("tpep_pickup_datetime").alias("h")).collect()
    per = Counter((r["pulocationid"], r["h"]) for r in rows)
    totals = Counter(r["pulocationid"] for r in rows)
    got = {(r["pulocationid"], r["pickup_hour"]): r for r in zones.zone_hourly_load(skewed).collect()}
    assert len(got) == len(per)
    for key, n in per.items():
        assert got[key]["trips"] == n
        assert got[key]["share"] == pytest.approx(n / totals[key[0]])
    assert got[(88, 8)]["trips"] == N // 3


def test_exact_percentiles_on_the_hot_day(skewed):
    rows = skewed.select(F.to_date("tpep_pickup_datetime").alias("d"), "trip_duration_minutes").collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r["d"], []).append(r["trip_duration_minutes"])
    got = {r["trip_date"]: r for r in sketches.duration_percentiles_daily(skewed).collect()}
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        assert got[day]["trips"] == n
        assert got[day]["median_minutes"] == pytest.approx(values[math.ceil(n / 2) - 1])
        assert got[day]["p90_minutes"] == pytest.approx(values[math.ceil(0.9 * n) - 1])


def test_repeated_rows_counted_exactly(skewed):
    report = audit.duplicate_trip_report(skewed).first()
    distinct = skewed.distinct().count()
    assert report["total_rows"] == N and report["distinct_rows"] == distinct
    assert report["extra_copies"] == N - distinct >= N // 3 - 1
