"""Marts brought up to date equal marts built anew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterlake.plans import mart_refresh
from meterlake.plans.lake import TripLake
from meterlake.sources import tables

AS_OF = 2024


def rows(df):
    return sorted(map(repr, df.collect()))


def test_refreshed_marts_equal_a_full_rebuild(spark, sf_tiny, tmp_path, monkeypatch):
    lake = TripLake(spark, sf_tiny)
    layouts = tables.trip_layouts(spark, sf_tiny)
    root = str(tmp_path / "marts")
    run = lambda listing: {r.table_name: r for r in mart_refresh.refresh_marts_job(spark, listing, layouts, root, AS_OF).collect()}
    # Only files of 2022, so that the next run also admits other years of theirs.
    old = lake.listing.where(F.col("file_name").contains("_2022-"))
    first = run(old)
    assert all(r.refreshed_rows == r.row_count for r in first.values())
    before = {name: rows(df) for name, df in mart_refresh.read_marts(spark, root).items()}

    # A run that stops before its end changes nothing.
    with monkeypatch.context() as m:
        m.setattr(mart_refresh.marts, "marts_from_cells", lambda cells: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run(lake.listing)
    assert {name: rows(df) for name, df in mart_refresh.read_marts(spark, root).items()} == before

    second = run(lake.listing)
    now = mart_refresh.read_marts(spark, root)
    for name, mart in (("daily_trip_summary", lake.daily), ("hourly_trip_patterns", lake.hourly), ("monthly_summary", lake.monthly)):
        assert rows(now[name]) == rows(mart)
        assert second[name].row_count == mart.count()
    assert len({r.total_trips for r in second.values()}) == 1
    assert all(r.refreshed_rows == 0 for r in run(lake.listing).values())

    # Covered files that disappear take their trips with them.
    run(old)
    assert {name: rows(df) for name, df in mart_refresh.read_marts(spark, root).items()} == before
