"""Approximate and iterative analytics checked against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.operators import money, sketches, zones
from meterlake.plans import lake_queries
from meterlake.plans.lake import TripLake


@pytest.fixture(scope="module")
def processed(spark, sf_small):
    df = TripLake(spark, sf_small).processed.cache()
    yield df
    df.unpersist()


def test_distinct_pairs_within_bounds(processed):
    est = {r["trip_date"]: r for r in sketches.approx_distinct_zone_pairs_daily(processed).collect()}
    keyed = processed.select(
        F.to_date("tpep_pickup_datetime").alias("d"),
        F.coalesce(F.col("pulocationid").cast("string"), F.lit("~")).alias("a"),
        F.coalesce(F.col("dolocationid").cast("string"), F.lit("~")).alias("b"),
    )
    exact = {r["d"]: r["n"] for r in keyed.groupBy("d").agg(F.count_distinct("a", "b").alias("n")).collect()}
    errors = [abs(est[d]["distinct_pairs_est"] - n) / n for d, n in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_within_rank_bound(processed):
    q = {(r["year"], r["month"]): r for r in sketches.approx_duration_quantiles_monthly(processed).collect()}
    by_month = {}
    for r in processed.select("year", "month", "trip_duration_minutes").collect():
        by_month.setdefault((r["year"], r["month"]), []).append(r["trip_duration_minutes"])
    for key, values in by_month.items():
        values.sort()
        n = len(values)
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q99", 0.99)):
            got = q[key][name]
            assert got in values
            target = math.ceil(p * n)
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (key, name)


def test_heavy_zones_found(processed):
    got = {(r["year"], r["month"], r["pulocationid"]): r["est_trips"] for r in sketches.approx_top_pickup_zones(processed).collect()}
    counts = processed.groupBy("year", "month", "pulocationid").agg(F.count("*").alias("c"))
    totals = {(r["year"], r["month"]): r["n"] for r in processed.groupBy("year", "month").agg(F.count("*").alias("n")).collect()}
    for r in counts.collect():
        key = (r["year"], r["month"], r["pulocationid"])
        n = totals[(r["year"], r["month"])]
        if r["pulocationid"] is None:
            continue
        if r["c"] > 0.01 * n:
            assert key in got and abs(got[key] - r["c"]) <= 0.005 * n
        if r["c"] < 0.005 * n:
            assert key not in got


def test_sample_is_reproducible_and_sized(processed):
    n = processed.count()
    for f in (0.05, 0.3):
        a = sketches.sample_trips(processed, f, seed=7)
        b = sketches.sample_trips(processed, f, seed=7)
        ca = a.count()
        assert abs(ca - f * n) <= 4 * math.sqrt(n * f * (1 - f))
        assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    assert sketches.sample_trips(processed, 1.0).count() == n


def test_samples_do_not_depend_on_input_splits(spark, sf_tiny):
    size = "spark.sql.files.maxPartitionBytes"
    before, found = spark.conf.get(size), []
    try:
        for limit in ("128m", "32k"):
            spark.conf.set(size, limit)
            found.append(sorted(map(repr, lake_queries.sample_trips(spark, sf_tiny, 0.1).collect())))
    finally:
        spark.conf.set(size, before)
    assert found[0] and found[0] == found[1]


def test_unsettled_zone_scores_are_an_error(spark):
    trips = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 3)], "pulocationid long, dolocationid long")
    with pytest.raises(RuntimeError, match="after 2 iterations"):
        zones.zone_flow_rank(trips, max_iterations=2)


def test_sample_stats_within_bounds(spark, sf_tiny):
    # At 1% the months are too small to judge; check the estimator at a 30% fraction instead.
    p = TripLake(spark, sf_tiny).processed
    est = {(r["year"], r["month"]): r for r in sketches.approx_trip_sample_stats(p, fraction=0.3, seed=3).collect()}
    stats = p.groupBy("year", "month").agg(
        F.count("*").alias("n"), F.avg("fare_amount").alias("mean"), F.stddev_pop("fare_amount").alias("sd")
    )
    for r in stats.collect():
        e = est.get((r["year"], r["month"]))
        if e is None:
            continue
        assert abs(e["est_trips"] - r["n"]) <= 4 * math.sqrt(0.3 * 0.7 * r["n"]) / 0.3 + 1


def _power_iteration(edges, damping=0.85, iterations=500):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[index[a], index[b]] += c
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(iterations):
        sink = s[out == 0].sum()
        flow = np.zeros(n)
        nz = out > 0
        flow += (s[nz, None] * w[nz] / out[nz, None]).sum(axis=0)
        s = (1 - damping) / n + damping * (flow + sink / n)
    return dict(zip(nodes, s))


def test_zone_flow_rank_matches_power_iteration(spark):
    rng = random.Random(11)
    pairs = [(rng.choice([1, 2, 3, 4, 88, 88, 88]), rng.choice([1, 2, 3, 5, 88])) for _ in range(400)]
    pairs += [(6, 6), (7, None), (None, 8)]  # a self-loop and trips with a missing end
    df = spark.createDataFrame(pairs, "pulocationid bigint, dolocationid bigint")
    got = {r["location_id"]: r["score"] for r in zones.zone_flow_rank(df).collect()}
    counts = {}
    for a, b in pairs:
        if a is not None and b is not None:
            counts[(a, b)] = counts.get((a, b), 0) + 1
    edges = [(a, b, c) for (a, b), c in counts.items()]
    # Zones seen at only one end of a trip with a missing other end are nodes without edges.
    edges_nodes = {a for a, _ in pairs if a is not None} | {b for _, b in pairs if b is not None}
    expected = _power_iteration(edges + [(v, v, 0.0) for v in edges_nodes])
    assert set(got) == edges_nodes
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for v, score in expected.items():
        assert got[v] == pytest.approx(score, abs=1e-9)


def test_fare_regression_matches_least_squares(spark):
    rng = np.random.default_rng(5)
    dist = rng.uniform(0.5, 20, 500)
    dur = dist * 3 + rng.uniform(1, 15, 500)
    fare = 3.0 + 2.5 * dist + 0.4 * dur + rng.normal(0, 1.5, 500)
    rows = [(float(a), float(b), float(c)) for a, b, c in zip(dist, dur, fare)] + [(1.0, 5.0, -4.0), (2.0, 6.0, None)]
    df = spark.createDataFrame(rows, "trip_distance double, trip_duration_minutes double, fare_amount double")
    got = money.fare_regression_model(df).first()
    x = np.column_stack([np.ones(500), dist, dur])
    coef, *_ = np.linalg.lstsq(x, fare, rcond=None)
    resid = fare - x @ coef
    r2 = 1 - (resid @ resid) / ((fare - fare.mean()) @ (fare - fare.mean()))
    assert got["rows"] == 500
    assert [got["intercept"], got["per_mile"], got["per_minute"]] == pytest.approx(list(coef), rel=1e-9)
    assert got["r2"] == pytest.approx(r2, rel=1e-9)


def test_duration_percentiles_are_nearest_rank(spark):
    base = dt.datetime(2024, 3, 1, 8, 0)
    minutes = [1, 2, 2, 3, 10, 11, 12, 30, 31, 45]
    rows = [(base, m * 1.0) for m in minutes] + [(base + dt.timedelta(days=1), 7.0)]
    df = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, trip_duration_minutes double")
    got = {r["trip_date"]: r for r in sketches.duration_percentiles_daily(df).collect()}
    day = got[dt.date(2024, 3, 1)]
    assert (day["trips"], day["median_minutes"], day["p90_minutes"]) == (10, 10.0, 31.0)
    one = got[dt.date(2024, 3, 2)]
    assert (one["median_minutes"], one["p90_minutes"]) == (7.0, 7.0)


def test_fare_regression_on_a_constant_regressor_gives_nulls(spark):
    rows = [(5.0, float(m), 10.0 + m) for m in range(10)]
    df = spark.createDataFrame(rows, "trip_distance double, trip_duration_minutes double, fare_amount double")
    got = money.fare_regression_model(df).first()
    assert got["rows"] == 10 and got["per_mile"] is None and got["intercept"] is None


def test_distinct_pairs_keep_null_ends_apart(spark):
    t = dt.datetime(2024, 1, 1, 8)
    rows = [(t, None, 5), (t, 5, None), (t, None, None), (t, None, None), (t, 5, 5), (t, -1, 5)]
    df = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, pulocationid bigint, dolocationid bigint")
    row = sketches.approx_distinct_zone_pairs_daily(df).first()
    assert (row["trips"], row["distinct_pairs_est"]) == (6, 5)
