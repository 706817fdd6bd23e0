"""Physical plan shape: pushed filters, pruned columns, no needless shuffles."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from meterlake.operators import cleaning, marts
from meterlake.plans import lake_queries
from meterlake.plans.lake import TripLake


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def lake(spark, sf_small):
    return TripLake(spark, sf_small)


def _trip_scans(plan: str) -> list[str]:
    blocks = re.split(r"\n\(\d+\) ", plan)
    return [b for b in blocks if b.startswith("Scan parquet") and "tpep_pickup_datetime" in b]


def test_rules_and_window_reach_the_scan(lake):
    plan = formatted(lake.processed)
    scans = _trip_scans(plan)
    assert len(scans) == 2  # one scan per raw layout
    lo, hi = lake.window
    for scan in scans:
        assert "IsNotNull(tpep_pickup_datetime)" in scan
        assert "GreaterThan(trip_distance,0.0)" in scan
        assert "LessThan(trip_distance,100.0)" in scan
        assert f"GreaterThanOrEqual(tpep_pickup_datetime,{lo}-01-01T00:00)" in scan
        assert f"LessThan(tpep_pickup_datetime,{hi + 1}-01-01T00:00)" in scan


def test_daily_mart_reads_only_its_columns(lake):
    plan = formatted(lake.daily)
    for scan in _trip_scans(plan):
        schema = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
        names = {part.split(":")[0] for part in schema.split(",")}
        assert names == {"tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "source_file"}


def test_file_list_is_a_filter_pushed_into_the_scan(lake):
    plan = formatted(lake.processed)
    assert "Join" not in plan and "Exchange" not in plan
    for scan in _trip_scans(plan):
        assert "In(source_file" in scan or "source_file" in scan.split("PushedFilters")[1]


def test_large_file_lists_are_broadcast_behind_a_count(lake):
    from meterlake.sources.evolving import restrict_to_files

    rows = restrict_to_files(lake.conformed_all, lake.discovered, file_count=lake.file_count)
    plan = formatted(rows)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_marts_aggregate_partially_before_the_shuffle(lake):
    plan = formatted(lake.monthly)
    assert plan.count("HashAggregate") >= 2
    assert "partial_count" in plan or "partial_sum" in plan


def test_cleaning_write_has_no_shuffle_of_trip_rows(lake):
    classified = cleaning.classify(lake.rows_read, lake.window)
    kept = cleaning.derive_speed_and_partitions(classified.where("reason IS NULL").drop("reason"))
    plan = formatted(kept)
    exchanges = re.findall(r"\n\(\d+\) (\w*Exchange)", plan)
    # Scan, filter, derive: nothing is exchanged between reading and writing.
    assert exchanges == []
    assert "Join" not in plan


def test_marts_job_scans_staging_once(spark, lake, tmp_path):
    staged = cleaning.stage_trips(lake.processed)
    plan = formatted(marts.hour_cells(staged))
    assert len(_trip_scans(plan)) == 2  # one per layout, shared by all three marts and the checks
    assert "Expand" not in plan


def test_exact_means_stay_in_generated_code(lake):
    plan = formatted(marts.daily_trip_summary(lake.staged))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", ["trips_by_pickup_zone", "borough_daily_demand", "airport_trip_share"])
def test_zone_reports_aggregate_before_joining_zones(lake, name):
    from meterlake.operators import zones

    df = getattr(zones, name)(lake.processed, lake.table("zone_lookup"))
    plan = formatted(df)
    order = [node for _, node in re.findall(r"\n\((\d+)\) (\w+)", plan)]
    join = order.index("BroadcastHashJoin")
    # Node numbers run from the leaves up: the partial and final aggregates of the
    # trips come before the join, so the join sees one row per zone (and day).
    assert order[:join].count("HashAggregate") >= 2
    assert "SortMergeJoin" not in plan


# Queries that run writes or iterate when called; their plans are checked elsewhere.
_EAGER = {
    "clean_trips_job", "scan_partitioned_trips", "verify_processed_output", "clean_trips_local_job",
    "build_marts_job", "export_marts_csv", "load_csv_typed", "publish_serving_tables", "ingest_new_files",
    "daily_scheduled_run", "rejected_trips_quarantine", "run_checks", "zone_flow_rank", "normalize_column_names",
    "approx_trip_sample_stats", "check_primary_key", "table_row_counts", "trip_totals_agree",
}
_RAW_COLUMNS = ("tpep_pickup_datetime", "trip_distance", "fare_amount", "pulocationid")


def test_single_partition_exchanges_carry_only_partial_aggregates(spark, sf_tiny):
    import inspect

    from meterlake.plans import lake_queries

    checked = 0
    for name, fn in inspect.getmembers(lake_queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != lake_queries.__name__ or name in _EAGER:
            continue
        plan = formatted(fn(spark, sf_tiny))
        for block in re.split(r"\n(?=\(\d+\) )", plan):
            head = block.split("\n")[0]
            if "Exchange" in head and "SinglePartition" in block:
                inputs = next(line for line in block.split("\n") if line.startswith("Input"))
                assert not any(c in inputs for c in _RAW_COLUMNS), (name, inputs)
                checked += 1
    assert checked >= 5


@pytest.mark.parametrize("query", [lake_queries.daily_for_year, lake_queries.file_volume_profile])
def test_reports_read_the_trips_once(spark, sf_small, query):
    assert len(_trip_scans(formatted(query(spark, sf_small)))) == 2  # one scan per raw layout
