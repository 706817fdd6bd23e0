"""Laws of the batch jobs over the stored lake inputs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from meterlake.config import DAILY_SERVING, SERVING_TABLES
from meterlake.operators import cleaning
from meterlake.plans import jobs
from meterlake.plans.lake import TripLake
from meterlake.sinks import files as sinks
from meterlake.sinks import serving
from meterlake.sources import lake_files, tables


@pytest.fixture(scope="module")
def lake(spark, sf_tiny):
    return TripLake(spark, sf_tiny)


@pytest.fixture(scope="module")
def cleaned(spark, lake, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("clean") / "processed")
    quarantine = str(tmp_path_factory.mktemp("clean") / "quarantine")
    report = jobs.clean_trips_job(
        spark, lake.listing, tables.trip_layouts(spark, lake.folder), out, lake.as_of_year, quarantine_output=quarantine
    )
    return report, out, quarantine


def _plan(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_funnel_from_the_write_equals_the_funnel_query(spark, lake, cleaned):
    report, _, _ = cleaned
    expected = cleaning.cleaning_funnel(lake.classified).first().asDict()
    assert report.funnel(spark).first().asDict() == expected


def test_quarantine_and_output_partition_the_input(spark, lake, cleaned):
    report, out, quarantine = cleaned
    written = lake_files.scan_partitioned(spark, out)
    rejected = spark.read.parquet(quarantine)
    assert written.count() + rejected.count() == lake.rows_read.count() == report.initial_rows
    assert {r["reason"] for r in rejected.select("reason").distinct().collect()} <= set(cleaning.REASONS)


def test_output_read_back_equals_the_processed_rows(spark, lake, cleaned):
    _, out, _ = cleaned
    back = lake_files.scan_partitioned(spark, out).select(*lake.processed.columns)
    assert _rows(back) == _rows(lake.processed)


def test_partition_filter_prunes_directories(spark, cleaned):
    _, out, _ = cleaned
    pruned = lake_files.scan_partitioned(spark, out, years=(2023, 2023), months=(1, 3))
    plan = _plan(pruned)
    assert "PartitionFilters" in plan and "year" in plan
    after = lake_files.scan_partitioned(spark, out).where("year = 2023 AND month BETWEEN 1 AND 3")
    assert _rows(pruned) == _rows(after)


def test_rerun_replaces_instead_of_appending(spark, lake, cleaned, tmp_path):
    out = str(tmp_path / "processed")
    for _ in range(2):
        jobs.clean_trips_job(spark, lake.listing, tables.trip_layouts(spark, lake.folder), out, lake.as_of_year)
    assert lake_files.scan_partitioned(spark, out).count() == cleaned[0].written


def test_empty_result_does_not_overwrite(spark, lake, cleaned, tmp_path):
    out = str(tmp_path / "processed")
    jobs.clean_trips_job(spark, lake.listing, tables.trip_layouts(spark, lake.folder), out, lake.as_of_year)
    with pytest.raises(sinks.EmptyOutputError):
        jobs.clean_trips_job(
            spark, lake.listing, tables.trip_layouts(spark, lake.folder), out, lake.as_of_year, window=(1900, 1901)
        )
    assert lake_files.scan_partitioned(spark, out).count() == cleaned[0].written


def test_verify_output_counts_files_and_rows(spark, cleaned, tmp_path):
    report, out, _ = cleaned
    row = lake_files.verify_output(spark, out).first()
    assert row["row_count"] == report.written and row["file_count"] >= 1
    empty = tmp_path / "nothing"
    empty.mkdir()
    (empty / "readme.txt").write_text("no data")
    with pytest.raises(lake_files.NoOutputFiles):
        lake_files.verify_output(spark, str(empty))


def test_one_pass_marts_equal_the_direct_marts(spark, lake, cleaned, tmp_path):
    _, out, _ = cleaned
    report = jobs.build_marts_job(spark, out, str(tmp_path / "marts"))
    direct = {"daily_trip_summary": lake.daily, "hourly_trip_patterns": lake.hourly, "monthly_summary": lake.monthly}
    for name, mart in direct.items():
        assert spark.table(name).columns == mart.columns
        assert _rows(spark.table(name)) == _rows(mart)
    counts = {r["table_name"]: r["row_count"] for r in report.row_counts.collect()}
    assert counts == {name: mart.count() for name, mart in direct.items()}
    assert [c["status"] for c in report.checks][:5] == ["pass"] * 5
    assert spark.table("stg_taxi_trips").count() == lake.staged.count()


def test_csv_round_trip_gives_the_serving_rows(spark, lake, tmp_path):
    root = str(tmp_path / "exports")
    counts = {r["table_name"]: r["row_count"] for r in jobs.export_marts_csv(spark, {"daily_trip_summary": lake.daily}, root).collect()}
    assert counts["daily_trip_summary"] == lake.daily.count()
    loaded = lake_files.load_csv_typed(spark, f"{root}/daily_trip_summary", DAILY_SERVING)
    assert _rows(loaded) == _rows(serving.conform_serving(lake.daily, DAILY_SERVING))
    with open(next(p for p in (os.path.join(root, "daily_trip_summary", f) for f in os.listdir(os.path.join(root, "daily_trip_summary"))) if p.endswith(".csv"))) as fh:
        assert fh.readline().strip() == ",".join(lake.daily.columns)


def test_malformed_csv_line_fails_the_load(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    header = ",".join(f.name for f in DAILY_SERVING.fields)
    # Made up for the test: a line with too few fields and one with text in a number field.
    (path / "part-0.csv").write_text(header + "\n2024-01-01,3,1.0\n")
    with pytest.raises(Exception):
        lake_files.load_csv_typed(spark, str(path), DAILY_SERVING).collect()
    (path / "part-0.csv").write_text(header + "\n2024-01-01,x,1,1,1,1,0,0,1,1,1,1\n")
    with pytest.raises(Exception):
        lake_files.load_csv_typed(spark, str(path), DAILY_SERVING).collect()


def test_serving_load_rejects_overflow_and_duplicate_keys(spark, lake, tmp_path):
    big = lake.daily.limit(1).withColumn("max_distance", F.lit(1.0e9))
    with pytest.raises(Exception):
        serving.conform_serving(big, DAILY_SERVING).collect()
    doubled = lake.daily.limit(1).unionByName(lake.daily.limit(1))
    with pytest.raises(serving.ServingLoadError):
        serving.require_keys({"daily_trip_summary": doubled})


def test_publish_serving_tables_declares_types(spark, lake, tmp_path):
    marts = {"daily_trip_summary": lake.daily, "hourly_trip_patterns": lake.hourly, "monthly_summary": lake.monthly}
    counts = jobs.publish_serving_tables(spark, marts, str(tmp_path / "serving")).collect()
    assert [r["table_name"] for r in counts] == list(SERVING_TABLES)
    for name, (schema, _) in SERVING_TABLES.items():
        types = dict(spark.table(f"serving.{name}").dtypes)
        for field in schema.fields:
            want = "string" if field.dataType.typeName() == "varchar" else field.dataType.simpleString()
            assert types[field.name] in (want, field.dataType.simpleString()), (name, field.name)


def test_ingest_twice_lands_nothing_new(spark, lake, tmp_path):
    root = str(tmp_path / "lake")
    layouts = tables.trip_layouts(spark, lake.folder)
    first = jobs.ingest_new_files(spark, lake.listing, lake.table("landed_files"), layouts, root).first()
    landed_rows = spark.read.parquet(f"{root}/trips").count()
    second = jobs.ingest_new_files(spark, lake.listing, lake.table("landed_files"), layouts, root).first()
    assert second["succeeded"] == 0 and second["failed"] == first["failed"]
    assert second["skipped"] == first["skipped"] + first["succeeded"]
    assert spark.read.parquet(f"{root}/trips").count() == landed_rows


def test_refresh_rebuilds_only_touched_months(spark, lake, tmp_path):
    root = str(tmp_path / "refresh")
    out = f"{root}/processed"
    from meterlake.sources import inventory

    landed = inventory.landed_names(lake.table("landed_files"))
    listing = lake.listing.join(landed, F.col("file_name") == F.col("landed_name"), "left_semi")
    layouts = tables.trip_layouts(spark, lake.folder)
    jobs.clean_trips_job(spark, listing, layouts, out, lake.as_of_year, window=lake.window)
    before = {
        (r["year"], r["month"]): r["n"]
        for r in lake_files.scan_partitioned(spark, out).groupBy("year", "month").agg(F.count("*").alias("n")).collect()
    }
    touched = jobs.refresh_changed_months(
        spark, lake.listing, lake.table("landed_files"), layouts, out, lake.as_of_year, ledger=f"{root}/_landed"
    )
    after = lake_files.scan_partitioned(spark, out).select(*lake.processed.columns)
    assert _rows(after) == _rows(lake.processed)
    untouched = set(before) - set(touched)
    counts = {(r["year"], r["month"]): r["n"] for r in after.groupBy("year", "month").agg(F.count("*").alias("n")).collect()}
    assert all(counts[k] == before[k] for k in untouched)
    # Names of files without rows stay pending.
    recorded = {r["file_name"] for r in spark.read.parquet(f"{root}/_landed").collect()} - {None}
    assert recorded <= {r["source_file"] for r in lake.conformed_all.select("source_file").distinct().collect()}
    # A second refresh finds no new file and touches nothing.
    assert jobs.refresh_changed_months(
        spark, lake.listing, lake.table("landed_files"), layouts, out, lake.as_of_year, ledger=f"{root}/_landed"
    ) == []


def test_local_job_keeps_far_years(spark, sf_tiny, tmp_path):
    out = str(tmp_path / "local")
    report = jobs.clean_trips_local_job(spark, tables.read_table(spark, sf_tiny, "trip_records"), out)
    back = lake_files.scan_partitioned(spark, out)
    assert back.count() == report.written
    assert "trip_type" not in back.columns


def test_daily_run_summary(spark, lake, tmp_path):
    row = jobs.daily_scheduled_run(
        spark,
        lambda: lake.listing,
        lambda: tables.trip_layouts(spark, lake.folder),
        str(tmp_path / "processed"),
        lake.as_of_year,
        wait_timeout_s=5,
        poll_s=1,
        retry_delay_s=0,
    ).first()
    assert row["status"] == "SUCCESS" and row["rows_written"] == lake.processed.count() and row["processed_files"] >= 1


def test_wait_for_files_times_out(spark):
    empty = spark.createDataFrame([], "file_path string, file_name string, size_bytes bigint, modified_at timestamp_ntz")
    with pytest.raises(TimeoutError):
        jobs.wait_for_files(lambda: empty, timeout_s=0.5, poll_s=0.1)


def test_retries_then_succeeds():
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise RuntimeError("transient")
        return "done"

    assert jobs.with_retries(flaky, "flaky step", retries=2, delay_s=0) == "done"
    assert len(calls) == 3


def test_refresh_admits_years_of_a_widened_window(spark, lake, tmp_path):
    # The earlier run saw only the landed files and their narrower window.
    from meterlake.sources import discovery, inventory

    root = str(tmp_path / "refresh-window")
    out = f"{root}/processed"
    landed = inventory.landed_names(lake.table("landed_files"))
    listing = lake.listing.join(landed, F.col("file_name") == F.col("landed_name"), "left_semi")
    layouts = tables.trip_layouts(spark, lake.folder)
    _, old_window = discovery.summarize(discovery.discover_files(listing), lake.as_of_year)
    jobs.clean_trips_job(spark, listing, layouts, out, lake.as_of_year)
    jobs.refresh_changed_months(
        spark, lake.listing, lake.table("landed_files"), layouts, out, lake.as_of_year, ledger=f"{root}/_landed"
    )
    after = lake_files.scan_partitioned(spark, out).select(*lake.processed.columns)
    assert _rows(after) == _rows(lake.processed)
    assert old_window[0] >= lake.window[0]


def test_serving_rounds_the_decimal_text_half_away(spark):
    schema = SERVING_TABLES["daily_trip_summary"][0]
    import datetime as dt

    row = (dt.date(2024, 1, 1), 1, 1.005, 2.675, -1.005, 0.016666666666666666, 1, 1, 12.345, 99999999.99, 1e-7, 5.0)
    df = spark.createDataFrame([row], ", ".join(f"{f.name} {'double' if f.dataType.typeName() == 'decimal' else f.dataType.simpleString()}" for f in schema.fields))
    got = serving.conform_serving(df, schema).first()
    assert [str(got[f.name]) for f in schema.fields if f.dataType.typeName() == "decimal"] == [
        "1.01", "2.68", "-1.01", "0.02", "12.35", "99999999.99", "0.00", "5.00"
    ]
    for bad in (float("nan"), float("inf"), 99999999.995):
        with pytest.raises(Exception):
            serving.conform_serving(df.withColumn("max_distance", F.lit(bad)), schema).collect()


def test_ingest_fails_when_the_lake_listing_cannot_be_read(spark, lake, tmp_path):
    from meterlake.sources import inventory

    bad = tmp_path / "listing"
    bad.mkdir()
    # Made up for the test: a listing file that is not Parquet.
    (bad / "part-0.parquet").write_bytes(b"not a listing")
    listing = spark.read.schema("object_key string, size_bytes bigint, last_modified timestamp_ntz").parquet(str(bad))
    with pytest.raises(inventory.LakeListingError):
        jobs.ingest_new_files(spark, lake.listing, listing, tables.trip_layouts(spark, lake.folder), str(tmp_path / "lake"))


def test_ingest_paths_agree(spark, lake, tmp_path, monkeypatch):
    from meterlake.sources import discovery

    layouts = tables.trip_layouts(spark, lake.folder)
    listed = jobs.ingest_new_files(spark, lake.listing, lake.table("landed_files"), layouts, str(tmp_path / "a")).first()
    monkeypatch.setattr(discovery, "MAX_LISTED_NAMES", 1)
    joined = jobs.ingest_new_files(spark, lake.listing, lake.table("landed_files"), layouts, str(tmp_path / "b")).first()
    assert listed.asDict() == joined.asDict()
    a = spark.read.parquet(str(tmp_path / "a" / "trips"))
    b = spark.read.parquet(str(tmp_path / "b" / "trips"))
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.select(*a.columns).collect()))


def test_refresh_reads_new_files_once_to_find_their_months(spark, tmp_path):
    """Two reads in all, the second one to rebuild the months; a file with dropped trips only has landed too."""
    reads = spark.sparkContext.accumulator(0)

    def count(_):
        reads.add(1)
        return True

    counted = F.udf(count, "boolean").asNondeterministic()  # so no filter runs before it
    trip = lambda day, miles, name: (f"{day} 08:00:00", f"{day} 08:30:00", miles, 1.0, name)
    kept, dropped, unread, old = (f"f_2024-{month}-a.parquet" for month in ("01", "02", "03", "12"))
    trips = [trip("2024-01-05", 2.0, kept), trip("2024-03-05", 2.0, kept), trip("2024-04-05", None, kept), trip("2024-02-05", -1.0, dropped)]
    columns = "tpep_pickup_datetime string, tpep_dropoff_datetime string, trip_distance double, passenger_count double, source_file string"
    layout = spark.createDataFrame(trips, columns).where(counted("source_file"))
    files = [(f"incoming/{name}", name, 1, None) for name in (kept, dropped, unread, old)]
    listing = spark.createDataFrame(files, "file_path string, file_name string, size_bytes long, modified_at timestamp_ntz")
    landed = spark.createDataFrame([(f"raw/{old}",)], "object_key string")
    out, ledger = str(tmp_path / "processed"), str(tmp_path / "landed")
    touched = jobs.refresh_changed_months(spark, listing, landed, [layout], out, 2024, ledger)
    assert touched == [(2024, 1), (2024, 3)]
    assert lake_files.scan_partitioned(spark, out).count() == 2
    assert {r["file_name"] for r in spark.read.parquet(ledger).collect()} == {kept, dropped, None}
    assert reads.value == 2 * len(trips)
