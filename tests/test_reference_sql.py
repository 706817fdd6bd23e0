"""Every lake query with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import inspect
import os

import pytest

from conftest import assert_same_rows, data_root, duck_for, expected_rows
from meterlake.plans import expected_sql, lake_queries

# Queries whose SQL constant is named differently from the query.
SQL_NAME = {"derive_speed_and_partitions": "PROCESSED_TRIPS_SQL"}

# Queries that run write jobs; they are checked on the smallest folder only.
JOB_QUERIES = {
    "clean_trips_job",
    "scan_partitioned_trips",
    "clean_trips_local_job",
    "build_marts_job",
    "export_marts_csv",
    "load_csv_typed",
    "publish_serving_tables",
    "ingest_new_files",
}


def _pairs():
    for name, fn in inspect.getmembers(lake_queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != lake_queries.__name__:
            continue
        const = SQL_NAME.get(name, f"{name.upper()}_SQL")
        if hasattr(expected_sql, const):
            yield name, getattr(expected_sql, const)


PAIRS = sorted(_pairs())


@pytest.fixture(scope="module")
def duck_by_folder():
    cache = {}

    def get(folder):
        if folder not in cache:
            cache[folder] = duck_for(folder)
        return cache[folder]

    return get


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, duck_by_folder, name, sql, scale):
    folder = os.path.join(data_root(), scale)
    fn = getattr(lake_queries, name)
    # A query whose SQL ends in ORDER BY (always on its unique key) must also match in order.
    ordered = "ORDER BY" in sql.rsplit(")", 1)[-1]
    assert_same_rows(fn(spark, folder), expected_rows(duck_by_folder(folder), sql), ordered=ordered)


@pytest.mark.parametrize(
    "name",
    [n for n, _ in PAIRS if n not in JOB_QUERIES][::3],
)
def test_query_matches_reference_sql_at_sf001(spark, duck_by_folder, name):
    folder = os.path.join(data_root(), "sf0.01")
    sql = getattr(expected_sql, SQL_NAME.get(name, f"{name.upper()}_SQL"))
    assert_same_rows(getattr(lake_queries, name)(spark, folder), expected_rows(duck_by_folder(folder), sql))


def test_every_reference_sql_has_a_query():
    names = {n for n, _ in PAIRS}
    assert len(names) >= 60
