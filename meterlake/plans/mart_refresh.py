"""Keeping the marts up to date without reading old trips again.

A run stores the sums of every pickup date and hour (see
:func:`meterlake.operators.marts.hour_cells`) beside the marts.  The next run reads
only what is new, adds it to those sums and recomputes the mart rows it touches.

Under ``root``, each run writes a folder of its own with the marts, the sums
(``cells``) and the names of the ``files`` covered.  A row in ``_runs`` then makes it
the current one, so a run that stops before leaves everything as it was.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.config import MART_NAMES, RULES, SOURCE_FILE, CleaningRules
from meterlake.functions import day_of_week_sunday0
from meterlake.operators import cleaning, marts
from meterlake.session import reliable_checkpoint
from meterlake.sinks import files as sinks
from meterlake.sources import discovery, evolving

log = logging.getLogger("meterlake.marts")

RUNS = "run string, finished_at timestamp, first_year int, last_year int"
# The key of each mart, and how it follows from the date and hour of a cell.
KEYS = {
    "daily_trip_summary": {"trip_date": "trip_date"},
    "hourly_trip_patterns": {"pickup_hour": "pickup_hour", "day_of_week": "day_of_week"},
    "monthly_summary": {"year": "year(trip_date)", "month": "month(trip_date)"},
}
TRIPS = {"daily_trip_summary": "total_trips", "hourly_trip_patterns": "trip_count", "monthly_summary": "total_trips"}


def current_run(spark: SparkSession, root: str) -> T.Row | None:
    """The last finished run, or None before the first one."""
    try:
        return spark.read.schema(RUNS).parquet(f"{root}/_runs").orderBy(F.desc("finished_at"), "run").first()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_marts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The marts of the last finished run."""
    run = current_run(spark, root.rstrip("/"))
    if run is None:
        raise FileNotFoundError(f"no finished run of the marts under {root}")
    return {name: spark.read.parquet(f"{root.rstrip('/')}/{run.run}/{name}") for name in MART_NAMES}


def rows_of(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Trips of the given files; the names of a bounded list are pushed into the scan."""
    names, count, _ = discovery.discovered_names(files, RULES.fallback_first_year)
    return evolving.restrict_to_files(rows, files, file_count=count, names=names)


def changed_cells(
    rows: DataFrame, files: DataFrame, covered: DataFrame | None, window: tuple[int, int], old_window: tuple[int, int] | None, rules: CleaningRules
) -> DataFrame:
    """Sums of the trips that this run adds to the last one's.

    Those are the trips of files not covered yet and, from covered ones, those of
    years that the last run's window left out.
    """

    def cells(trips: DataFrame, years: tuple[int, int]) -> DataFrame:
        return marts.hour_cells(cleaning.stage_trips(cleaning.clean(trips, years, rules)))

    if covered is None or old_window is None:
        return cells(rows, window)
    found = cells(rows_of(rows, files.join(covered, "file_name", "left_anti")), window)
    lo, hi = window
    for years in ((lo, min(hi, old_window[0] - 1)), (max(lo, old_window[1] + 1), hi)):
        if years[0] <= years[1]:
            found = found.unionByName(cells(rows_of(rows, covered), years))
    return found


def refresh_marts_job(
    spark: SparkSession,
    listing: DataFrame,
    layouts: Sequence[DataFrame],
    root: str,
    as_of_year: int,
    raw_folder: str = "incoming",
    rules: CleaningRules = RULES,
) -> DataFrame:
    """Bring the three marts under ``root`` up to date with the discovered raw files.

    Afterwards each mart equals a full rebuild from all discovered files, within the
    year window that their names give.  Mart rows whose trips did not change are
    copied as they are.  Trips of years that left the window go; if a covered file
    is no longer discovered, the marts are rebuilt, since its trips cannot be told
    from others any more.  Files without a readable row stay uncovered.

    Returns one row per mart: table_name, row_count, refreshed_rows (keys that gained
    or lost trips) and total_trips.
    """
    root = root.rstrip("/")
    discovered = discovery.discover_files(listing, raw_folder)
    names, n_files, window = discovery.discovered_names(discovered, as_of_year)
    if n_files == 0:
        raise discovery.NoInputFiles("no raw .parquet files were discovered")
    rows = evolving.restrict_to_files(evolving.scan_evolving(layouts), discovered, file_count=n_files, names=names)
    files = discovered.select("file_name").distinct()
    last = current_run(spark, root)
    covered = spark.read.parquet(f"{root}/{last.run}/files") if last else None
    if covered is not None and covered.join(files, "file_name", "left_anti").limit(1).count():
        log.warning("files covered by the marts are gone; rebuilding")
        last = covered = None

    found = changed_cells(rows, files, covered, window, last and (last.first_year, last.last_year), rules)
    gained = reliable_checkpoint(marts.add_up(found, "trip_date", "pickup_hour"))
    if last:
        old = spark.read.parquet(f"{root}/{last.run}/cells")
        inside = F.year("trip_date").between(*window)
        cells = marts.add_up(old.where(inside).unionByName(gained), "trip_date", "pickup_hour")
        touched = gained.unionByName(old.where(~inside))
    else:
        cells = touched = gained
    touched = touched.select("trip_date", "pickup_hour", day_of_week_sunday0("trip_date").alias("day_of_week"))

    run = f"run-{uuid.uuid4().hex[:12]}"
    write = lambda df, name: df.write.options(**sinks.COMMIT_OPTIONS).parquet(f"{root}/{run}/{name}")
    write(cells, "cells")
    new = files if covered is None else files.join(covered, "file_name", "left_anti")
    readable = rows_of(rows, new).select(F.col(SOURCE_FILE).alias("file_name")).distinct()
    write(readable if covered is None else readable.union(covered), "files")

    report = []
    for name, mart in marts.marts_from_cells(spark.read.parquet(f"{root}/{run}/cells")).items():
        keys = reliable_checkpoint(touched.select(*(F.expr(e).alias(k) for k, e in KEYS[name].items())).distinct())
        if last:
            kept = spark.read.parquet(f"{root}/{last.run}/{name}").join(keys, [*KEYS[name]], "left_anti")
            mart = kept.unionByName(mart.join(keys, [*KEYS[name]], "left_semi"))
        write(mart.orderBy(*KEYS[name]), name)
        row_count, trips = spark.read.parquet(f"{root}/{run}/{name}").agg(F.count("*"), F.coalesce(F.sum(TRIPS[name]), F.lit(0))).first()
        report.append((name, row_count, keys.count(), trips))
    done = spark.createDataFrame([(run, *window)], "run string, first_year int, last_year int").withColumn("finished_at", F.current_timestamp())
    done.write.mode("append").options(**sinks.COMMIT_OPTIONS).parquet(f"{root}/_runs")
    return spark.createDataFrame(report, "table_name string, row_count bigint, refreshed_rows bigint, total_trips bigint")
