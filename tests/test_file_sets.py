"""Real raw folders: drifting layouts, unreadable files, discovery rules and repeat ingestion."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterlake.plans import jobs
from meterlake.sources import discovery, evolving, inventory, lake_files, raw_folder
from meterlake.sources.discovery import NoInputFiles

T0 = dt.datetime(2022, 1, 5, 8, 0, 0)


def _plan(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _trip_columns(n: int, start: dt.datetime):
    pickups = [start + dt.timedelta(hours=i) for i in range(n)]
    return {
        "tpep_pickup_datetime": pa.array(pickups, pa.timestamp("us")),
        "tpep_dropoff_datetime": pa.array([p + dt.timedelta(minutes=12) for p in pickups], pa.timestamp("us")),
        "trip_distance": pa.array([2.5] * n, pa.float64()),
    }


def _write(path, columns):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.table(columns), path)


@pytest.fixture()
def source(tmp_path):
    root = tmp_path / "source"
    inc = root / "incoming"
    # 2022 layout: bigint ids, int64 passenger count and airport fee.
    cols = _trip_columns(3, T0)
    cols.update(
        VendorID=pa.array([1, 2, 1], pa.int64()),
        passenger_count=pa.array([1, 2, 3], pa.int64()),
        airport_fee=pa.array([0, 1, 0], pa.int64()),
    )
    _write(str(inc / "t_2022-01.parquet"), cols)
    # A second file in the same layout, read by the same scan.
    same = _trip_columns(2, dt.datetime(2022, 2, 3, 7, 0))
    same.update(
        VendorID=pa.array([2, 2], pa.int64()),
        passenger_count=pa.array([1, 1], pa.int64()),
        airport_fee=pa.array([0, 0], pa.int64()),
    )
    _write(str(inc / "t_2022-02.parquet"), same)
    # 2023 layout: columns reordered, int32 ids, double passengers, 'Airport_fee'.
    cols = _trip_columns(2, dt.datetime(2023, 1, 9, 9, 0))
    reordered = {
        "Airport_fee": pa.array([1.25, 0.0]),
        "passenger_count": pa.array([1.0, 2.0]),
        "VendorID": pa.array([2, 2], pa.int32()),
        **cols,
    }
    _write(str(inc / "t_2023-01.parquet"), reordered)
    # 2024 layout: no airport fee and an extra column nobody else has.
    cols = _trip_columns(2, dt.datetime(2024, 1, 3, 7, 0))
    cols.update(passenger_count=pa.array([1.0, 1.0]), shift_code=pa.array(["a", "b"]))
    _write(str(inc / "t_2024-01.parquet"), cols)
    # A file without a year in its name.
    cols = _trip_columns(1, dt.datetime(2022, 6, 1, 12, 0))
    cols.update(passenger_count=pa.array([2.0]))
    _write(str(inc / "misc.parquet"), cols)
    # Made up for the test: a file named like data that holds text, a text file, a nested copy.
    (inc / "t_2021-01.parquet").write_bytes(b"not parquet at all\n" * 10)
    (inc / "notes.txt").write_text("hello")
    _write(str(inc / "sub" / "x.parquet"), _trip_columns(1, T0) | {"passenger_count": pa.array([1.0])})
    return str(root)


def test_discovery_of_direct_parquet_children(spark, source):
    names = {r["file_name"] for r in discovery.discover_files(raw_folder.list_source(spark, source)).collect()}
    assert names == {
        "t_2022-01.parquet", "t_2022-02.parquet", "t_2023-01.parquet", "t_2024-01.parquet", "misc.parquet", "t_2021-01.parquet"
    }


def test_drifting_layouts_land_in_the_same_columns(spark, source, tmp_path):
    out = str(tmp_path / "processed")
    report = jobs.clean_raw_folder_job(spark, source, out, as_of_year=2024)
    assert report.skipped_files == ["t_2021-01.parquet"]
    assert report.window == (2021, 2024)  # the unreadable 2021 file still lowers the window
    assert report.files_processed == 5
    df = lake_files.scan_partitioned(spark, out)
    types = dict(df.dtypes)
    assert types["passenger_count"] == "double" and types["airport_fee"] == "double" and types["vendorid"] == "bigint"
    rows = {r["source_file"]: r for r in df.collect()}
    assert set(rows) == {"t_2022-01.parquet", "t_2022-02.parquet", "t_2023-01.parquet", "t_2024-01.parquet", "misc.parquet"}
    assert rows["t_2023-01.parquet"]["airport_fee"] in (1.25, 0.0)
    assert rows["t_2024-01.parquet"]["airport_fee"] is None
    assert rows["t_2024-01.parquet"]["shift_code"] in ("a", "b")
    assert rows["t_2022-01.parquet"]["shift_code"] is None
    assert df.count() == 10 == report.written


def test_one_scan_per_distinct_layout(spark, source):
    from meterlake.sources.evolving import scan_evolving_conformed

    listing = discovery.discover_files(raw_folder.list_source(spark, source))
    layouts, unreadable = raw_folder.read_raw_files(spark, source, listing)
    assert len(layouts) == 4  # five readable files, two of them in the same layout
    assert [r["file_path"].rsplit("/", 1)[-1] for r in unreadable.collect()] == ["t_2021-01.parquet"]
    plan = _plan(scan_evolving_conformed(layouts))
    assert len(re.findall(r"\n\(\d+\) Scan parquet", plan)) == 4


def test_cleaning_a_folder_twice_gives_the_same_output(spark, source, tmp_path):
    out = str(tmp_path / "processed")
    jobs.clean_raw_folder_job(spark, source, out, as_of_year=2024)
    first = sorted(map(repr, lake_files.scan_partitioned(spark, out).collect()))
    jobs.clean_raw_folder_job(spark, source, out, as_of_year=2024)
    assert sorted(map(repr, lake_files.scan_partitioned(spark, out).collect())) == first


def test_empty_folder_is_an_error(spark, tmp_path):
    root = tmp_path / "empty"
    (root / "incoming").mkdir(parents=True)
    (root / "incoming" / "readme.txt").write_text("nothing here")
    with pytest.raises(NoInputFiles):
        jobs.clean_raw_folder_job(spark, str(root), str(tmp_path / "out"), as_of_year=2024)


def test_only_unreadable_files_is_an_error(spark, tmp_path):
    root = tmp_path / "bad"
    (root / "incoming").mkdir(parents=True)
    # Made up for the test: text bytes under a Parquet name.
    (root / "incoming" / "t_2020-01.parquet").write_bytes(b"garbage" * 50)
    with pytest.raises(jobs.NoReadableFiles):
        jobs.clean_raw_folder_job(spark, str(root), str(tmp_path / "out"), as_of_year=2024)


def test_ingesting_the_same_folder_twice_adds_no_rows(spark, source, tmp_path):
    lake = str(tmp_path / "lake")
    first = jobs.ingest_raw_folder_job(spark, source, lake).first()
    assert (first["succeeded"], first["failed"], first["skipped"]) == (5, 1, 0)
    rows_after_first = spark.read.parquet(f"{lake}/trips").count()
    second = jobs.ingest_raw_folder_job(spark, source, lake).first()
    assert (second["succeeded"], second["failed"], second["skipped"]) == (0, 1, 5)
    assert spark.read.parquet(f"{lake}/trips").count() == rows_after_first == 10
    landed = {r["source_file"] for r in spark.read.parquet(f"{lake}/trips").select("source_file").distinct().collect()}
    assert landed == {"t_2022-01.parquet", "t_2022-02.parquet", "t_2023-01.parquet", "t_2024-01.parquet", "misc.parquet"}


def test_lake_inventory_of_a_folder(spark, source):
    listing = inventory.list_lake(spark, source)
    totals = inventory.lake_inventory_totals(listing).first()
    assert totals["object_count"] == 8
    sizes = inventory.lake_inventory(listing).select(F.sum("size_mib")).first()[0]
    assert sizes == pytest.approx(totals["total_size_mib"])


def test_only_damaged_files_count_as_unreadable(spark, tmp_path):
    # Made up for the test: an empty file, a text and a Parquet frame around nonsense.
    for name, data in (("a", b""), ("b", b"text"), ("c", b"PAR1" + b"x" * 40 + (20).to_bytes(4, "little") + b"PAR1")):
        (tmp_path / name).write_bytes(data)
    paths = spark.createDataFrame([(str(tmp_path / n),) for n in "abc"], "file_path string")
    assert evolving.footer_layouts(paths).where("error is null").count() == 0
    with pytest.raises(Exception, match="gone"):
        evolving.footer_layouts(spark.createDataFrame([(str(tmp_path / "gone"),)], "file_path string")).collect()
