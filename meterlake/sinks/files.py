"""Writers of the lake: partitioned Parquet, partition refreshes, CSV exports.

Writes go through Spark's file committer with the classic two-step commit:
tasks write under ``_temporary`` and only the job commit moves files into
place, so readers (which skip ``_``-prefixed paths) never see a half-written
run, and a rerun with overwrite replaces whatever an interrupted run left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from meterlake.config import PARTITION_COLUMNS

COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "1"}


class EmptyOutputError(RuntimeError):
    """A run would overwrite its output with nothing."""


def refuse_empty(df: DataFrame) -> None:
    """Fail when ``df`` has no rows (the check stops at the first row found)."""
    if df.limit(1).count() == 0:
        raise EmptyOutputError("the result is empty; refusing to overwrite the output (pass allow_empty=True)")


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_columns: Sequence[str] = PARTITION_COLUMNS,
    mode: str = "overwrite",
    allow_empty: bool = False,
) -> None:
    """Write Parquet partitioned by ``partition_columns`` (default year and month).

    No repartition is added: each input split writes the few month folders
    its rows fall in, so the write needs no shuffle.  With ``mode`` overwrite
    the whole output is replaced; an empty result is refused unless allowed.
    """
    if mode == "overwrite" and not allow_empty:
        refuse_empty(df)
    writer = df.write.mode(mode).options(**COMMIT_OPTIONS).partitionBy(*partition_columns)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_columns: Sequence[str] = PARTITION_COLUMNS) -> None:
    """Overwrite only the partitions present in ``df``; all others stay untouched."""
    (
        df.write.mode("overwrite")
        .options(**COMMIT_OPTIONS)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns)
        .parquet(path)
    )


def materialize_table(df: DataFrame, name: str, path: str) -> None:
    """Rebuild a table in full: Parquet at ``path``, registered in the catalog as ``name``."""
    spark = df.sparkSession
    df.write.mode("overwrite").options(**COMMIT_OPTIONS).parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")


def export_csv(df: DataFrame, path: str) -> int:
    """Comma-separated text with a header line, replacing an earlier export.

    Returns the number of data lines written, counted while writing.  Spark
    writes one header per part file; readers with ``header`` set skip each.
    """
    lines = Observation("exported_lines")
    observed = df.observe(lines, F.count(F.lit(1)).alias("n"))
    observed.write.mode("overwrite").options(**COMMIT_OPTIONS).option("header", "true").csv(path)
    return int(lines.get["n"])
