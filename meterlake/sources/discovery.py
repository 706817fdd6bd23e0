"""Listing the raw folder and deriving a run's year window from it.

A listing is a DataFrame with one row per object: ``file_path`` (relative to
the listing root or absolute), ``file_name`` (base name), ``size_bytes`` and
``modified_at``.  It comes either from a stored inventory table or from
:func:`list_folder`, which asks Spark's ``binaryFile`` source for file
metadata without reading any file content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.config import RULES
from meterlake.functions import base_name, file_name_year

LISTING_COLUMNS = ("file_path", "file_name", "size_bytes", "modified_at")


class NoInputFiles(RuntimeError):
    """Raised when a run finds nothing to read."""


def list_folder(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Listing of every file under ``folder`` (metadata only, content is never read).

    Spark lists the folder in parallel; zero-byte files are not reported by
    the ``binaryFile`` source.
    """
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    files = reader.load(folder).select("path", "length", "modificationTime")
    return files.select(
        F.col("path").alias("file_path"),
        base_name("path").alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def discover_files(listing: DataFrame, folder: str = "incoming", suffix: str = ".parquet") -> DataFrame:
    """Raw files a cleaning run reads: direct children of ``folder`` ending in ``suffix``.

    The suffix test is case-sensitive.  Nested objects (archives, copies in
    sub-folders) are not discovered.  Zero-byte files are kept here; reading
    them fails later and they are reported as skipped.
    """
    prefix = folder.rstrip("/") + "/"
    direct_child = F.col("file_path") == F.concat(F.lit(prefix), F.col("file_name"))
    return listing.where(direct_child & F.col("file_name").endswith(suffix)).select(*LISTING_COLUMNS)


def require_files(discovered: DataFrame) -> None:
    """Fail the run when discovery found no file."""
    if discovered.limit(1).count() == 0:
        raise NoInputFiles("no raw .parquet files were discovered")


def year_window(discovered: DataFrame, as_of_year: int) -> DataFrame:
    """One row (lo, hi): the pickup years a run accepts.

    lo is the smallest year named by a discovered file, hi the larger of the
    largest such year and ``as_of_year``.  Without any named year the window
    runs from the fallback first year to ``as_of_year``.  Files that turn out
    to be unreadable still count, because the window is fixed before reading.
    """
    years = discovered.select(file_name_year("file_name").alias("y"))
    return years.agg(
        F.coalesce(F.min("y"), F.lit(RULES.fallback_first_year)).cast("int").alias("lo"),
        F.greatest(F.coalesce(F.max("y"), F.lit(as_of_year)), F.lit(as_of_year)).cast("int").alias("hi"),
    )


def resolve_year_window(discovered: DataFrame, as_of_year: int) -> tuple[int, int]:
    """The year window as two integers (a single-row aggregate)."""
    row = year_window(discovered, as_of_year).first()
    return int(row["lo"]), int(row["hi"])


# Up to this many discovered files, their names travel to the scans as a filter
# list (pushed into the Parquet scan); beyond it the list stays distributed.
MAX_LISTED_NAMES = 10_000


def window_from_years(years: list[int | None], as_of_year: int) -> tuple[int, int]:
    """The year window from the years named by discovered files (None for unnamed)."""
    named = [y for y in years if y is not None]
    if not named:
        return RULES.fallback_first_year, as_of_year
    return min(named), max(max(named), as_of_year)


def discovered_names(
    discovered: DataFrame, as_of_year: int, max_names: int = MAX_LISTED_NAMES
) -> tuple[list[str] | None, int, tuple[int, int]]:
    """(file names or None, number of files, year window) in one small job.

    When at most ``max_names`` files are discovered their names are returned
    (the listing is metadata, bounded by the file count); otherwise the count
    and window come from a single-row aggregate and the names stay in Spark.
    """
    rows = discovered.select("file_name", file_name_year("file_name").alias("y")).limit(max_names + 1).collect()
    if len(rows) <= max_names:
        names = sorted({r["file_name"] for r in rows})
        return names, len(rows), window_from_years([r["y"] for r in rows], as_of_year)
    n, window = summarize(discovered, as_of_year)
    return None, n, window


def summarize(discovered: DataFrame, as_of_year: int) -> tuple[int, tuple[int, int]]:
    """(number of discovered files, year window) from one single-row aggregate.

    The file count is what proves the file list small enough to broadcast.
    """
    years = discovered.select(file_name_year("file_name").alias("y"))
    row = years.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.min("y"), F.lit(RULES.fallback_first_year)).cast("int").alias("lo"),
        F.greatest(F.coalesce(F.max("y"), F.lit(as_of_year)), F.lit(as_of_year)).cast("int").alias("hi"),
    ).first()
    return int(row["n"]), (int(row["lo"]), int(row["hi"]))
