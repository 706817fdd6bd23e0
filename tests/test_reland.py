"""Corrected files replace their earlier rows in the lake, and only those."""

from __future__ import annotations

from datetime import datetime

from meterlake.plans import jobs
from meterlake.sinks.files import replace_partitions
from meterlake.sources.evolving import scan_evolving

TRIP = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count double, trip_distance double, source_file string"
OLD, LANDED, NEW = datetime(2024, 1, 1), datetime(2024, 2, 1), datetime(2024, 3, 1)


def test_outdated_files_are_replaced_once(spark, tmp_path):
    root = str(tmp_path / "lake")
    trips = lambda rows: spark.createDataFrame([(OLD, OLD, 1.0, float(d), f"{f}.parquet") for d, f in rows], TRIP)
    held = lambda: sorted((r.source_file[:-8], r.trip_distance) for r in spark.read.parquet(f"{root}/trips").collect())
    times = {"fixed": NEW, "same": LANDED, "older": OLD, "broken": NEW, "unlanded": NEW}
    listing = spark.createDataFrame(
        [(f"incoming/{f}.parquet", f"{f}.parquet", 1, t) for f, t in times.items()], "file_path string, file_name string, size_bytes long, modified_at timestamp_ntz"
    )
    lake = [(f"raw/{f}.parquet", 1, LANDED) for f in times if f != "unlanded"] + [("raw/again/fixed.parquet", 1, OLD), ("raw/", 0, NEW)]
    landed = spark.createDataFrame(lake, "object_key string, size_bytes long, last_modified timestamp_ntz")
    replace_partitions(scan_evolving([trips([(1, "fixed"), (2, "fixed"), (3, "same"), (4, "older"), (5, "broken")])]), f"{root}/trips", ("source_file",))

    now = trips([(10, "fixed"), (10, "fixed"), (11, "fixed"), (30, "same"), (40, "older"), (60, "unlanded")])
    run = lambda: {tuple(r) for r in jobs.reland_updated_files(spark, listing, landed, [now], root).collect()}
    broken = ("broken.parquet", NEW, LANDED, 0)
    assert run() == {("fixed.parquet", NEW, LANDED, 3), broken}
    after = [("broken", 5.0), ("fixed", 10.0), ("fixed", 10.0), ("fixed", 11.0), ("older", 4.0), ("same", 3.0)]
    assert held() == after
    assert run() == {broken}
    assert held() == after
