"""Resent trips against a comparison with every trip, and the size of published flows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from meterlake.operators import privacy
from meterlake.plans import jobs

SCHEMA = "vendorid int, pulocationid long, dolocationid long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
DRIFT = timedelta(seconds=120)


def brute_force(sent, trips):
    near = lambda a, b: a is not None and b is not None and abs(a - b) <= DRIFT
    same = [t for t in trips if None not in t[:3] and t[:3] == sent[:3] and near(t[3], sent[3]) and near(t[4], sent[4])]
    return len(same), min((t[3] for t in same), key=lambda p: (abs(p - sent[3]), p), default=None)


def test_resends_equal_a_comparison_with_every_trip(spark, tmp_path):
    rng = random.Random(2)
    midnight = datetime(2024, 3, 1)

    def trip():
        pickup = midnight + timedelta(seconds=rng.randrange(-600, 600, 30), microseconds=rng.choice((0, 0, 1)))
        ends = rng.choice((1, 2, None)), rng.choice((88, 88, 7)), rng.choice((3, None, 3, 3))
        return (*ends, rng.choice((pickup, pickup, pickup, None)), pickup + timedelta(seconds=rng.choice((300, 420, 421))))

    trips = [trip() for _ in range(300)]
    trips += trips[:20]
    sent = [trip() for _ in range(60)] + [(1, 88, 3, midnight - timedelta(days=20_000), midnight)]
    resent = spark.createDataFrame([(i, *t, f"note {i}") for i, t in enumerate(sent)], f"resend_id long, {SCHEMA}, note string")
    known = spark.createDataFrame(trips, SCHEMA)
    want = {i: brute_force(t, trips) for i, t in enumerate(sent)}
    output = str(tmp_path / "new")
    assert {r[0]: tuple(r[1:]) for r in jobs.screen_resends(resent, known, output).collect()} == want
    new = spark.read.parquet(output)
    assert new.columns == resent.columns
    assert {r.resend_id for r in new.collect()} == {i for i, (n, _) in want.items() if n == 0}
    assert jobs.screen_resends(resent, known.limit(0), output).where("matches = 0").count() == len(sent)


def test_small_flows_are_merged_until_large_enough(spark):
    zones = spark.createDataFrame([(1, "North"), (2, "North"), (3, "South"), (4, "South")], "location_id long, borough string")
    flows = {(1, 3): 12, (1, 4): 6, (1, None): 4, (2, 3): 5, (2, 4): 5, (4, 1): 3, (99, None): 6, (None, 3): 4, (98, 99): 4}
    rows = [(2024, 1, a, b, 2.0, 10.0) for (a, b), n in flows.items() for _ in range(n)]
    trips = spark.createDataFrame(rows, "year int, month int, pulocationid long, dolocationid long, trip_distance double, trip_duration_minutes double")
    got = {tuple(r) for r in privacy.publish_private_trips(trips, zones).drop("year", "month", "avg_distance", "avg_duration").collect()}
    assert got == {
        (1, 1, 3, "North", "South", 12),
        (2, 2, None, "North", "South", 10),
        (3, None, None, "Unknown", "Unknown", 10),
    }
