"""The lake's batch jobs: clean, build marts, export, publish, ingest, refresh, daily run.

Each job takes DataFrames for its inputs (a raw-file listing, the raw trip
layouts, a lake listing) and paths for its outputs, so the same code runs
over stored inventory tables or over listings made from real folders.

Cleaning reads the raw rows once: the rows are classified, the funnel counts
are observed on the way, and the kept rows are written partitioned by pickup
year and month without any shuffle.  Building the marts reads the staging
columns once: one aggregate by date and hour holds what the daily, hourly and
monthly marts and the data tests add up.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Decimal
from functools import reduce
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterlake.config import MART_NAMES, PICKUP, SERVING_TABLES, SOURCE_FILE, CleaningRules, RULES
from meterlake.functions import base_name
from meterlake.operators import cleaning, marts, quality, resends
from meterlake.session import reliable_checkpoint
from meterlake.sinks import files as sinks
from meterlake.sinks import serving
from meterlake.sources import discovery, evolving, inventory, lake_files
from meterlake.sources import raw_folder as raw

log = logging.getLogger("meterlake.jobs")


class NoReadableFiles(RuntimeError):
    """Every discovered raw file was unreadable."""


@dataclass
class CleaningReport:
    """What a cleaning run did: its funnel, skipped files and output folder."""

    output: str
    window: tuple[int, int] | None
    files_processed: int
    initial_rows: int
    after_required: int
    after_quality: int
    written: int
    skipped_files: list[str] = field(default_factory=list)

    @property
    def loss_pct(self) -> float | None:
        """Percent of read rows not written, rounded half away from zero (exact)."""
        if self.initial_rows == 0:
            return None
        lost = Decimal((self.initial_rows - self.after_quality) * 100) / Decimal(self.initial_rows)
        return float(lost.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))

    def funnel(self, spark: SparkSession) -> DataFrame:
        row = (
            self.files_processed,
            self.initial_rows,
            self.after_required,
            self.after_quality,
            self.written,
            self.initial_rows - self.after_required,
            self.after_required - self.after_quality,
            self.loss_pct,
        )
        schema = (
            "files_processed bigint, initial_rows bigint, after_required bigint, after_quality bigint, "
            "written bigint, removed_required bigint, removed_quality bigint, loss_pct double"
        )
        return spark.createDataFrame([row], schema)


def readable_files(
    discovered: DataFrame, rows: DataFrame, names: list[str] | None = None
) -> tuple[int, list[str]]:
    """(number of discovered files with rows, names of discovered files without any).

    Only the ``source_file`` column is scanned, and it is reduced to distinct
    names inside each task before anything is shuffled.  With the discovered
    names known (a bounded list), those distinct names are all that is needed.
    """
    if names is not None:
        seen = {r[SOURCE_FILE] for r in rows.select(SOURCE_FILE).distinct().collect()}
        skipped = sorted(n for n in names if n not in seen)
        return len(names) - len(skipped), skipped
    named = rows.select(F.col(SOURCE_FILE).alias("_name")).distinct().withColumn("_read", F.lit(True))
    flagged = discovered.select("file_name").join(named, F.col("file_name") == F.col("_name"), "left")
    status = flagged.select("file_name", F.coalesce("_read", F.lit(False)).alias("_read")).collect()
    skipped = sorted(r["file_name"] for r in status if not r["_read"])
    return len(status) - len(skipped), skipped


def clean_trips_job(
    spark: SparkSession,
    listing: DataFrame,
    layouts: Sequence[DataFrame],
    output: str,
    as_of_year: int,
    quarantine_output: str | None = None,
    allow_empty: bool = False,
    window: tuple[int, int] | None = None,
    raw_folder: str = "incoming",
    rules: CleaningRules = RULES,
) -> CleaningReport:
    """The scheduled cleaning job.

    Discovers the raw files (failing when there are none), fixes the year
    window from their names (or takes ``window``), conforms the drifting
    layouts, reports unreadable files (failing when none is readable),
    applies every rule and writes the kept rows partitioned by year and
    month, replacing the old output.  Rejected rows go to
    ``quarantine_output`` when given.
    """
    discovered = discovery.discover_files(listing, raw_folder)
    names, n_files, named_window = discovery.discovered_names(discovered, as_of_year)
    if n_files == 0:
        raise discovery.NoInputFiles("no raw .parquet files were discovered")
    window = window or named_window
    rows = evolving.restrict_to_files(evolving.scan_evolving(layouts), discovered, file_count=n_files, names=names)
    n_readable, skipped = readable_files(discovered, rows, names)
    for name in skipped:
        log.warning("skipping unreadable raw file %s", name)
    if n_readable == 0:
        raise NoReadableFiles("none of the discovered raw files could be read")
    report = _clean_and_write(rows, window, output, quarantine_output, allow_empty, rules)
    report.files_processed = n_readable
    report.skipped_files = skipped
    log.info("cleaning funnel: %s", report)
    return report


def _clean_and_write(
    rows: DataFrame,
    window: tuple[int, int] | None,
    output: str,
    quarantine_output: str | None,
    allow_empty: bool,
    rules: CleaningRules,
) -> CleaningReport:
    classified = cleaning.classify(rows, window, rules)

    def kept_rows(df: DataFrame) -> DataFrame:
        return cleaning.derive_speed_and_partitions(df.where(F.col(cleaning.REASON).isNull()).drop(cleaning.REASON))

    if not allow_empty:
        sinks.refuse_empty(kept_rows(classified))
    # The funnel is observed on the rows the write itself reads: one pass.
    funnel = Observation("cleaning_funnel")
    observed = classified.observe(funnel, *cleaning.funnel_metrics(F.col(cleaning.REASON)))
    sinks.write_partitioned(kept_rows(observed), output, allow_empty=True)
    counts = funnel.get
    if quarantine_output is not None:
        sinks.write_partitioned(cleaning.quarantine(classified), quarantine_output, partition_columns=("reason",), allow_empty=True)
    return CleaningReport(
        output=output,
        window=window,
        files_processed=0,
        initial_rows=int(counts["initial_rows"]),
        after_required=int(counts["after_required"]),
        after_quality=int(counts["after_quality"]),
        written=int(counts["after_quality"]),
    )


def clean_trips_local_job(
    spark: SparkSession, trips: DataFrame, output: str, allow_empty: bool = False, rules: CleaningRules = RULES
) -> CleaningReport:
    """The local cleaning job: one folder of current-layout trips, no discovery and no year window.

    Column names are normalized but values are not cast; every rule applies
    and rows of any year keep their own partitions.
    """
    rows = evolving.normalize_names(trips)
    report = _clean_and_write(rows, None, output, None, allow_empty, rules)
    report.files_processed = rows.select(SOURCE_FILE).distinct().count() if SOURCE_FILE in rows.columns else 0
    log.info("local cleaning funnel: %s", report)
    return report


# --- marts ---------------------------------------------------------------------


@dataclass
class MartsReport:
    row_counts: DataFrame
    checks: list
    tables: dict[str, str]


def build_marts_job(
    spark: SparkSession, processed_root: str, marts_root: str, staging_view: str = "stg_taxi_trips"
) -> MartsReport:
    """Staging view, nine data tests and the three marts, rebuilt in full.

    The sums of each date and hour are written with a reliable checkpoint before
    the marts are added up from them, so the staged
    trips are scanned exactly once and a lost executor does not rescan them.
    Error-level test failures fail the job; warnings are logged.
    """
    staged = cleaning.stage_trips(lake_files.scan_partitioned(spark, processed_root))
    staged.createOrReplaceTempView(staging_view)
    cells = reliable_checkpoint(marts.hour_cells(staged))
    checks = marts.checks_from_cells(cells)
    for c in checks:
        if c["status"] == "warn":
            log.warning("data test warning: %s(%s) failures=%d", c["check_name"], c["column_name"], c["failures"])
    quality.enforce(checks)
    tables = {}
    for name, mart in marts.marts_from_cells(cells).items():
        path = f"{marts_root.rstrip('/')}/{name}"
        sinks.materialize_table(mart, name, path)
        tables[name] = path
    counts = quality.table_row_counts({name: spark.table(name) for name in MART_NAMES})
    return MartsReport(row_counts=counts, checks=checks, tables=tables)


def export_marts_csv(spark: SparkSession, tables_by_name: Mapping[str, DataFrame], export_root: str) -> DataFrame:
    """One CSV folder per mart with a header; (table_name, row_count) of data lines written."""
    counts = []
    for name, mart in tables_by_name.items():
        path = f"{export_root.rstrip('/')}/{name}"
        counts.append((name, sinks.export_csv(mart, path)))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def publish_serving_tables(spark: SparkSession, tables_by_name: Mapping[str, DataFrame], serving_root: str) -> DataFrame:
    """Drop, recreate and fill the typed serving tables; (table_name, row_count) per table."""
    ordered = {name: tables_by_name[name] for name in SERVING_TABLES if name in tables_by_name}
    return serving.publish_catalog_tables(spark, ordered, serving_root)


# --- incremental landing and partition refresh -------------------------------


def landed_name_set(spark: SparkSession, lake_listing: DataFrame, ledger: str | None) -> DataFrame:
    """Base names already in the lake: the lake listing plus names this code landed itself."""
    try:
        lake_listing.limit(1).count()  # an unreadable listing fails here, before anything lands
        names = inventory.landed_names(lake_listing)
    except Exception as exc:
        raise inventory.LakeListingError(f"cannot read the lake listing: {exc}") from exc
    if ledger is not None:
        recorded = _read_ledger(spark, ledger)
        if recorded is not None:
            names = names.unionByName(recorded.where("file_name is not null").select(F.col("file_name").alias("landed_name"))).distinct()
    return names


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    """The ledger of landed names, or None before anything was landed."""
    try:
        return spark.read.schema("file_name string, landed_at timestamp, first_year int, last_year int").parquet(ledger)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def ingest_new_files(
    spark: SparkSession,
    listing: DataFrame,
    lake_listing: DataFrame,
    layouts: Sequence[DataFrame],
    lake_root: str,
    raw_folder: str = "incoming",
    conformed: bool = False,
) -> DataFrame:
    """Land source files whose base name is not yet in the lake.

    Each landed file's trips are written to ``<lake_root>/trips`` partitioned
    by ``source_file`` with dynamic partition overwrite, so landing a file
    again replaces its rows instead of doubling them; landed names are then
    appended to ``<lake_root>/_landed``, so a rerun skips them.  A pending
    file without any readable row counts as failed and stays pending.
    Returns one row: succeeded, failed, skipped.  ``layouts`` are raw
    layouts, or already conformed ones when ``conformed`` is set.
    """
    return _ingest(spark, listing, lake_listing, layouts, lake_root, raw_folder, conformed).drop("rows_landed")


def _ingest(
    spark: SparkSession,
    listing: DataFrame,
    lake_listing: DataFrame,
    layouts: Sequence[DataFrame],
    lake_root: str,
    raw_folder: str,
    conformed: bool,
) -> DataFrame:
    root = lake_root.rstrip("/")
    ledger = f"{root}/_landed"
    candidates = discovery.discover_files(listing, raw_folder)
    landed = landed_name_set(spark, lake_listing, ledger)
    trips = evolving.scan_evolving_conformed(layouts) if conformed else evolving.scan_evolving(layouts)
    listed = candidates.select("file_name").limit(discovery.MAX_LISTED_NAMES + 1).collect()
    if len(listed) <= discovery.MAX_LISTED_NAMES:
        counts = _ingest_listed(spark, sorted({r["file_name"] for r in listed}), landed, trips, root, ledger)
    else:
        counts = _ingest_distributed(candidates, landed, trips, root, ledger)
    log.info("ingest: succeeded=%d failed=%d skipped=%d rows_landed=%d", *counts)
    return spark.createDataFrame([counts], "succeeded bigint, failed bigint, skipped bigint, rows_landed bigint")


def _land(spark: SparkSession, rows: DataFrame, succeeded: DataFrame, root: str, ledger: str) -> int:
    """Write the rows and record their files; returns the number of rows, counted while writing."""
    landed = Observation("landed_rows")
    counted = rows.observe(landed, F.count(F.lit(1)).alias("n"))
    sinks.replace_partitions(counted, f"{root}/trips", partition_columns=(SOURCE_FILE,))
    succeeded.select("file_name").withColumn("landed_at", F.current_timestamp()).write.mode("append").parquet(ledger)
    return int(landed.get["n"])


def _ingest_listed(
    spark: SparkSession, names: list[str], landed: DataFrame, trips: DataFrame, root: str, ledger: str
) -> tuple[int, int, int, int]:
    """Landing for a bounded candidate list: small collects and pushed IN filters."""
    already = {
        r["landed_name"] for r in landed.where(F.col("landed_name").isin(names)).select("landed_name").distinct().collect()
    }
    pending = [n for n in names if n not in already]
    readable = {
        r[SOURCE_FILE] for r in trips.where(F.col(SOURCE_FILE).isin(pending)).select(SOURCE_FILE).distinct().collect()
    }
    succeeded = [n for n in pending if n in readable]
    rows_landed = 0
    if succeeded:
        rows = trips.where(F.col(SOURCE_FILE).isin(succeeded))
        rows_landed = _land(spark, rows, spark.createDataFrame([(n,) for n in succeeded], "file_name string"), root, ledger)
    return len(succeeded), len(pending) - len(succeeded), len(names) - len(pending), rows_landed


def _ingest_distributed(
    candidates: DataFrame, landed: DataFrame, trips: DataFrame, root: str, ledger: str
) -> tuple[int, int, int, int]:
    """Landing for a very long candidate list: joins instead of collected lists."""
    spark = candidates.sparkSession
    pending = inventory.pending_files(candidates, landed)
    rows = evolving.restrict_to_files(trips, pending)
    named = rows.select(F.col(SOURCE_FILE).alias("_name")).distinct()
    succeeded = reliable_checkpoint(
        pending.join(named, pending["file_name"] == named["_name"], "left_semi").select("file_name")
    )
    n_candidates = candidates.count()
    n_pending = pending.count()
    n_succeeded = succeeded.count()
    rows_landed = 0
    if n_succeeded:
        rows_landed = _land(spark, evolving.restrict_to_files(rows, succeeded), succeeded, root, ledger)
    return n_succeeded, n_pending - n_succeeded, n_candidates - n_pending, rows_landed


def reland_updated_files(
    spark: SparkSession,
    listing: DataFrame,
    lake_listing: DataFrame,
    layouts: Sequence[DataFrame],
    lake_root: str,
    raw_folder: str = "incoming",
) -> DataFrame:
    """Replace the lake's rows of files that were delivered again after they had landed.

    A file is outdated when its ``modified_at`` is later than its latest landing, by base
    name in the lake listing or the ledger.  Returns one row per outdated file: file_name,
    modified_at, landed_at (that latest landing) and rows_landed.  A file without any
    readable row has rows_landed 0, keeps its earlier rows and stays outdated.

    Each file is one partition of ``<lake_root>/trips`` and is overwritten whole, so the
    rows of other files stay untouched and a run that was stopped can simply run again.
    The landing time recorded is the start of the run: a file delivered once more while
    the run reads it is outdated again.
    """
    root = lake_root.rstrip("/")
    ledger = f"{root}/_landed"
    started = spark.range(1).select(F.current_timestamp()).first()[0]
    landings = lake_listing.select(base_name("object_key").alias("file_name"), F.col("last_modified").alias("landed_at"))
    recorded = _read_ledger(spark, ledger)
    if recorded is not None:
        landings = landings.unionByName(recorded.where("file_name is not null").select("file_name", F.col("landed_at").cast("timestamp_ntz")))
    latest = landings.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    discovered = discovery.discover_files(listing, raw_folder).select("file_name", "modified_at")
    outdated = reliable_checkpoint(discovered.join(latest, "file_name").where("modified_at > landed_at"))

    listed = [r["file_name"] for r in outdated.select("file_name").limit(discovery.MAX_LISTED_NAMES + 1).collect()]
    names = listed if len(listed) <= discovery.MAX_LISTED_NAMES else None
    rows = evolving.restrict_to_files(evolving.scan_evolving(layouts), outdated, names=names)
    counts = rows.groupBy(F.col(SOURCE_FILE).alias("file_name")).agg(F.count(F.lit(1)).alias("rows_landed"))
    report = reliable_checkpoint(outdated.join(counts, "file_name", "left").fillna(0, ["rows_landed"]))
    readable = report.where("rows_landed > 0")
    if not readable.isEmpty():
        sinks.replace_partitions(rows, f"{root}/trips", partition_columns=(SOURCE_FILE,))
        # A source whose clock runs ahead must not make its files outdated for ever.
        landed_at = F.greatest(F.lit(started), F.col("modified_at").cast("timestamp"))
        readable.select("file_name", landed_at.alias("landed_at")).write.mode("append").parquet(ledger)
    return report


def screen_resends(resent: DataFrame, trips: DataFrame, output: str) -> DataFrame:
    """Write the resent trips that ``trips`` does not hold yet to ``output``, with all their columns.

    Returns the matches of every resend, see :func:`resends.near_repeat_trips`.
    """
    matches = reliable_checkpoint(resends.near_repeat_trips(resent, trips))
    new = resent.join(matches.where("matches = 0"), "resend_id", "left_semi")
    new.write.mode("overwrite").options(**sinks.COMMIT_OPTIONS).parquet(output)
    return matches


def refresh_changed_months(
    spark: SparkSession,
    listing: DataFrame,
    lake_listing: DataFrame,
    layouts: Sequence[DataFrame],
    output: str,
    as_of_year: int,
    ledger: str,
    raw_folder: str = "incoming",
    rules: CleaningRules = RULES,
) -> list[tuple[int, int]]:
    """Re-clean what new files touch and replace only those (year, month) partitions.

    New files are discovered files not yet landed (by base name, in the lake
    listing or the ledger).  The affected partitions are the months of their
    kept rows, found by reading the new files alone, once.  New file names or a new
    ``as_of_year`` can also move the year window: the previous run's window is
    recorded in ``ledger`` (before the first refresh it follows from the landed
    names), and every month of a newly admitted year is affected too.

    Affected months are rebuilt from every discovered file (a late row of an
    old file keeps its place); their pickup ranges are pushed into the scan.
    Partitions of years outside the window are emptied.  New files with rows
    are then recorded in ``ledger``; unreadable ones stay pending.
    """
    discovered = discovery.discover_files(listing, raw_folder)
    names, n_files, window = discovery.discovered_names(discovered, as_of_year)
    if n_files == 0:
        raise discovery.NoInputFiles("no raw .parquet files were discovered")
    recorded = _read_ledger(spark, ledger)
    runs = recorded.where("first_year is not null") if recorded is not None else None
    last_run = runs.orderBy(F.col("landed_at").desc()).first() if runs is not None else None
    landed = landed_name_set(spark, lake_listing, ledger)
    old_files = discovered.join(landed, F.col("file_name") == F.col("landed_name"), "left_semi")
    n_old, old_window = discovery.summarize(old_files, as_of_year)
    if last_run is not None:
        n_old, old_window = 1, (last_run["first_year"], last_run["last_year"])

    new_files = reliable_checkpoint(inventory.pending_files(discovered, landed).select("file_name"))
    new_names, n_new, _ = discovery.discovered_names(new_files, as_of_year)
    trips = evolving.scan_evolving(layouts)
    new_trips = evolving.restrict_to_files(trips, new_files, file_count=n_new, names=new_names)
    # One pass finds the new files that have rows and the months of the rows the rules keep (null for the others).
    month = F.when(F.col(cleaning.REASON).isNull(), F.trunc(PICKUP, "month")).alias("month")
    seen = cleaning.classify(new_trips, window, rules).select(F.col(SOURCE_FILE).alias("file_name"), month)
    seen = reliable_checkpoint(seen.distinct())
    readable = seen.select("file_name").distinct()
    touched = seen.select("month").where("month is not null").distinct().collect()
    affected = {(r["month"].year, r["month"].month) for r in touched}
    lo, hi = window
    admitted = [y for y in range(lo, hi + 1) if not n_old or not old_window[0] <= y <= old_window[1]]
    affected |= {(y, m) for y in admitted for m in range(1, 13)}
    if affected:
        rows = evolving.restrict_to_files(trips, discovered, file_count=n_files, names=names)
        sinks.replace_partitions(cleaning.clean(rows.where(in_months(affected)), window, rules), output)
    written = lake_files.scan_partitioned(spark, output)
    outside = written.where(~F.col("year").between(lo, hi)).select("year", "month").distinct().collect()
    for r in outside:
        written.drop("year", "month").limit(0).write.mode("overwrite").parquet(f"{output}/year={r['year']}/month={r['month']}")
    # The row without a name records the run's window, also when no file is new.
    run = spark.createDataFrame([(None, lo, hi)], "file_name string, first_year int, last_year int")
    done = readable.unionByName(run, allowMissingColumns=True).withColumn("landed_at", F.current_timestamp())
    done.write.mode("append").parquet(ledger)
    log.info("refreshed %d partitions, emptied %d", len(affected), len(outside))
    return sorted(affected)


def in_months(months: set[tuple[int, int]]) -> Column:
    """Whether a trip's pickup lies in one of the months, as one range for each unbroken run of them."""
    numbers = {12 * y + m - 1 for y, m in months}
    starts = sorted(n for n in numbers if n - 1 not in numbers)
    ends = sorted(n + 1 for n in numbers if n + 1 not in numbers)
    first_day = lambda n: F.lit(f"{n // 12:04d}-{n % 12 + 1:02d}-01").cast("timestamp_ntz")
    ranges = [(F.col(PICKUP) >= first_day(a)) & (F.col(PICKUP) < first_day(b)) for a, b in zip(starts, ends)]
    return reduce(Column.__or__, ranges)


# --- the daily run -------------------------------------------------------------

T_ = TypeVar("T_")


def with_retries(step: Callable[[], T_], name: str, retries: int = 2, delay_s: float = 300.0) -> T_:
    """Run ``step``, retrying a failure ``retries`` times ``delay_s`` apart."""
    for attempt in range(retries + 1):
        try:
            return step()
        except Exception:
            if attempt == retries:
                log.exception("%s failed after %d attempts", name, attempt + 1)
                raise
            log.warning("%s failed (attempt %d), retrying in %.0fs", name, attempt + 1, delay_s, exc_info=True)
            time.sleep(delay_s)
    raise AssertionError("unreachable")


def wait_for_files(
    listing_source: Callable[[], DataFrame], timeout_s: float = 1800.0, poll_s: float = 60.0, raw_folder: str = "incoming"
) -> DataFrame:
    """Poll the raw listing until at least one file is discovered, or time out."""
    deadline = time.monotonic() + timeout_s
    while True:
        discovered = discovery.discover_files(listing_source(), raw_folder)
        if discovered.limit(1).count() > 0:
            return discovered
        if time.monotonic() >= deadline:
            raise TimeoutError(f"no raw files arrived within {timeout_s:.0f}s")
        time.sleep(poll_s)


def daily_scheduled_run(
    spark: SparkSession,
    listing_source: Callable[[], DataFrame],
    layouts_source: Callable[[], Sequence[DataFrame]],
    output: str,
    as_of_year: int,
    wait_timeout_s: float = 1800.0,
    poll_s: float = 60.0,
    retries: int = 2,
    retry_delay_s: float = 300.0,
) -> DataFrame:
    """Wait for raw files, clean, verify the output and log a run summary.

    Each step is retried ``retries`` times.  Returns one row: files_processed,
    rows_written, processed_files, status.
    """
    with_retries(lambda: wait_for_files(listing_source, wait_timeout_s, poll_s), "wait for raw files", retries, retry_delay_s)
    report = with_retries(
        lambda: clean_trips_job(spark, listing_source(), layouts_source(), output, as_of_year),
        "clean trips",
        retries,
        retry_delay_s,
    )
    verified = with_retries(lambda: lake_files.verify_output(spark, output).first(), "verify output", retries, retry_delay_s)
    summary = (report.files_processed, report.written, int(verified["file_count"]), "SUCCESS")
    log.info(
        "daily run: files_processed=%d rows_written=%d processed_files=%d status=%s", *summary
    )
    return spark.createDataFrame([summary], "files_processed bigint, rows_written bigint, processed_files bigint, status string")


def clean_raw_folder_job(
    spark: SparkSession,
    source_root: str,
    output: str,
    as_of_year: int,
    raw_folder: str = "incoming",
    quarantine_output: str | None = None,
    allow_empty: bool = False,
    rules: CleaningRules = RULES,
    skip_corrupt_pages: bool = False,
) -> CleaningReport:
    """The scheduled cleaning job over a real folder of raw Parquet files.

    Lists ``<source_root>/<raw_folder>`` (direct children ending in
    '.parquet'), fixes the year window from all discovered names (unreadable
    files included), reads the files grouped by footer layout, skips and
    reports files whose footer cannot be read (failing when none can), and
    cleans and writes like :func:`clean_trips_job`.
    """
    discovered = reliable_checkpoint(discovery.discover_files(raw.list_source(spark, source_root), raw_folder))
    n_files, window = discovery.summarize(discovered, as_of_year)
    if n_files == 0:
        raise discovery.NoInputFiles("no raw .parquet files were discovered")
    layouts, unreadable = raw.read_raw_files(spark, source_root, discovered, skip_corrupt_pages)
    skipped = sorted(r["file_path"].rsplit("/", 1)[-1] for r in unreadable.collect())
    for name in skipped:
        log.warning("skipping unreadable raw file %s", name)
    if not layouts:
        raise NoReadableFiles("none of the discovered raw files could be read")
    rows = evolving.scan_evolving_conformed(layouts)
    report = _clean_and_write(rows, window, output, quarantine_output, allow_empty, rules)
    report.files_processed = n_files - len(skipped)
    report.skipped_files = skipped
    return report


def ingest_raw_folder_job(
    spark: SparkSession,
    source_root: str,
    lake_root: str,
    lake_listing: DataFrame | None = None,
    raw_folder: str = "incoming",
) -> DataFrame:
    """Land new raw Parquet files from a real source folder into the lake.

    The source is listed (metadata only); files already landed, by base name
    in ``lake_listing`` or in the lake's own ledger, are skipped; the rest are
    read by footer layout and landed as in :func:`ingest_new_files`.
    Returns one row: succeeded, failed (unreadable) and skipped files, and rows_landed.
    """
    listing = raw.list_source(spark, source_root)
    discovered = discovery.discover_files(listing, raw_folder)
    layouts, _ = raw.read_raw_files(spark, source_root, discovered)
    if lake_listing is None:
        lake_listing = spark.createDataFrame([], "object_key string, size_bytes bigint, last_modified timestamp_ntz")
    if not layouts:
        layouts = [evolving.empty_conformed(spark)]
    return _ingest(spark, listing, lake_listing, layouts, lake_root, raw_folder, conformed=True)
