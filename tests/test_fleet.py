"""Trips under way at the same time, against a count at every moment."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from meterlake.operators import fleet

SCHEMA = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"


def brute_force(trips):
    real = [(a, b) for a, b in trips if a and b and a < b]
    moments = {a for a, _ in real}
    for a, b in real:
        day = datetime(a.year, a.month, a.day) + timedelta(days=1)
        while day < b:
            moments.add(day)
            day += timedelta(days=1)
    best = {}
    for m in sorted(moments):
        n = sum(a <= m < b for a, b in real)
        if n > best.get(m.date(), (0, None))[0]:
            best[m.date()] = (n, m)
    return best


def test_peaks_equal_a_count_at_every_moment(spark):
    rng = random.Random(1)
    start = datetime(2024, 2, 27)
    at = lambda: start + timedelta(minutes=rng.randrange(0, 5 * 24 * 60, 10), microseconds=rng.choice((0, 0, 1)))
    trips = [(t, t + timedelta(minutes=rng.choice((0, 10, 30, 600, -5)))) for t in (at() for _ in range(300))]
    trips += [
        (start, start + timedelta(days=12)),  # dates without an event of their own
        (datetime(2024, 5, 1, 23, 50), datetime(2024, 5, 2)),  # ends at midnight
        (datetime(2024, 6, 1, 8), datetime(2024, 6, 1, 9)),  # touches the next one
        (datetime(2024, 6, 1, 9), datetime(2024, 6, 1, 10)),
        (None, start), (start, None), trips[0], trips[0],
    ]
    df = spark.createDataFrame(trips, SCHEMA).repartition(3)
    got = {r.trip_date: (r.peak_trips, r.peak_at) for r in fleet.peak_trips_under_way(df).collect()}
    assert got == brute_force(trips)
    assert fleet.peak_trips_under_way(df.limit(0)).count() == 0


def test_vehicles_needed_equal_a_simulated_day(spark):
    rng = random.Random(3)
    start = datetime(2024, 2, 28)
    at = lambda: start + timedelta(minutes=rng.randrange(0, 3 * 24 * 60, 7), microseconds=rng.choice((0, 1)))
    trips = [(rng.choice((1, 1, 2, None)), rng.choice((1, 2, 999)), t, t + timedelta(minutes=rng.choice((7, 14, 700)))) for t in (at() for _ in range(400))]
    events = {}
    for pickup_zone, dropoff_zone, pickup, dropoff in trips:
        for zone, moment, change in ((pickup_zone, pickup, 1), (dropoff_zone, dropoff, -1)):
            if zone is not None:
                events.setdefault((moment.date(), zone), []).append((moment, change))
    want = {}
    for key, day in events.items():
        free = needed = 0
        for _, change in sorted(day):  # at one moment, vehicles are freed first
            free -= change
            needed = max(needed, -free)
        want[key] = (sum(c == 1 for _, c in day), sum(c == -1 for _, c in day), needed)
    df = spark.createDataFrame(trips, f"pulocationid long, dolocationid long, {SCHEMA}")
    assert {(r[0], r[1]): tuple(r[2:]) for r in fleet.vehicles_needed_by_zone(df).collect()} == want
    assert fleet.vehicles_needed_by_zone(df.limit(0)).count() == 0


def test_vehicles_needed_shuffles_no_derived_column(spark):
    """What is shuffled comes straight from an aggregate: hour, date and difference are added afterwards."""
    df = spark.createDataFrame([], f"pulocationid long, dolocationid long, {SCHEMA}")
    lines = fleet.vehicles_needed_by_zone(df)._jdf.queryExecution().executedPlan().toString().splitlines()
    sent = [below for line, below in zip(lines, lines[1:]) if "Exchange hashpartitioning" in line]
    assert len(sent) == 3 and all("HashAggregate" in line for line in sent)


def test_vehicles_needed_when_a_zone_is_crowded_at_one_moment(spark):
    """Repeated trips count each time, and vehicles freed at the moment of a pickup serve it."""
    eight, nine = datetime(2024, 5, 1, 8), datetime(2024, 5, 1, 9)
    trips = [(1, 2, eight, nine)] * 500 + [(2, 1, nine, nine + timedelta(hours=1))] * 700 + [(None, None, eight, nine), (3, 3, None, None)]
    df = spark.createDataFrame(trips, f"pulocationid long, dolocationid long, {SCHEMA}")
    got = {r.zone_id: tuple(r)[2:] for r in fleet.vehicles_needed_by_zone(df).collect()}
    assert got == {1: (500, 700, 500), 2: (700, 500, 200)}
