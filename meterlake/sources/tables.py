"""The lake's input tables, read from one folder of Parquet files.

A folder holds the raw trips in their two layouts (``trip_records`` for the
current file layout, ``trip_records_legacy`` for the older one, each row
naming its raw file in ``source_file``), the listing of the raw folder
(``raw_files``), the listing of objects already landed in the lake
(``landed_files``) and the zone dimension (``zone_lookup``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_LAYOUT_TABLES: tuple[str, ...] = ("trip_records", "trip_records_legacy")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def trip_layouts(spark: SparkSession, folder: str) -> list[DataFrame]:
    """The raw trips, one DataFrame per file layout."""
    return [read_table(spark, folder, name) for name in TRIP_LAYOUT_TABLES]
