"""The lake's object listing: inventory, totals, and which source files are still pending.

A lake listing has one row per object: ``object_key``, ``size_bytes`` and
``last_modified``; it comes from a stored inventory or from
:func:`list_lake`, which lists a folder with Spark's ``binaryFile`` source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions import base_name, broadcast_if_small

BYTES_PER_MIB = 1048576.0


class LakeListingError(RuntimeError):
    """The lake listing could not be read; appending blindly would duplicate rows."""


def list_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Every object under ``folder`` (recursive, metadata only)."""
    try:
        files = (
            spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select("path", "length", "modificationTime")
        )
    except Exception as exc:
        raise LakeListingError(f"cannot list {folder}: {exc}") from exc
    return files.select(
        F.col("path").alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"),
    )


def lake_inventory(listing: DataFrame) -> DataFrame:
    """Every object with its size in MiB (unrounded) and modification time."""
    return listing.select(
        "object_key", (F.col("size_bytes").cast("double") / F.lit(BYTES_PER_MIB)).alias("size_mib"), "last_modified"
    ).orderBy("object_key")


def lake_inventory_totals(listing: DataFrame) -> DataFrame:
    """Object count and total size in MiB (folder markers count)."""
    return listing.agg(
        F.count(F.lit(1)).alias("object_count"),
        F.coalesce(F.sum("size_bytes").cast("double") / F.lit(BYTES_PER_MIB), F.lit(0.0)).alias("total_size_mib"),
    )


def landed_names(listing: DataFrame) -> DataFrame:
    """Distinct base names of landed objects (a name landed twice counts once)."""
    return listing.select(base_name("object_key").alias("landed_name")).distinct()


def pending_files(discovered: DataFrame, landed: DataFrame) -> DataFrame:
    """Discovered files whose base name is not yet landed (exact, case-sensitive).

    ``landed`` is a frame of ``landed_name``; sizes and times are ignored.
    """
    names = broadcast_if_small(landed)
    return (
        discovered.join(names, discovered["file_name"] == names["landed_name"], "left_anti")
        .select("file_path", "file_name", "size_bytes")
        .orderBy("file_path")
    )
