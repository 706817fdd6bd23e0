"""Raw trip files in a real folder: listing, layout groups and unreadable files.

The listing has the same columns as a stored inventory (``file_path`` relative
to the source root, ``file_name``, ``size_bytes``, ``modified_at``), so
discovery, the year window and pending-file checks work the same on both.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.session import reliable_checkpoint
from meterlake.sources import discovery, evolving


def _root_marker(root: str) -> str:
    """``root`` as it appears inside the paths Spark reports, ending in '/'.

    Spark reports fully qualified paths (``file:/data/src/...``,
    ``s3://bucket/src/...``); a local root is made absolute and a scheme
    prefix on it is dropped, so the marker is found in those paths.
    """
    path = root.rstrip("/")
    if "://" not in path:
        path = os.path.abspath(path[len("file:") :] if path.startswith("file:") else path)
    return path + "/"


def _relative(path_column: str, root: str):
    marker = _root_marker(root).replace("'", "''")
    return F.expr(f"substring({path_column}, instr({path_column}, '{marker}') + {len(marker)})")


def list_source(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``, with ``file_path`` relative to it (metadata only)."""
    listed = discovery.list_folder(spark, root, recursive=True)
    return listed.withColumn("file_path", _relative("file_path", root)).where(F.col("file_path") != "")


def read_raw_files(
    spark: SparkSession, root: str, files: DataFrame, skip_corrupt_pages: bool = False
) -> tuple[list[DataFrame], DataFrame]:
    """Conformed layouts of the listed files and the files that could not be read.

    Footers are read on the executors; each distinct layout becomes one
    Parquet scan with the file name as ``source_file``.
    """
    base = root.rstrip("/") if "://" in root else _root_marker(root).rstrip("/")
    paths = files.select(F.concat(F.lit(base + "/"), F.col("file_path")).alias("file_path"))
    footers = reliable_checkpoint(evolving.footer_layouts(paths))
    return evolving.read_layout_groups(spark, footers, skip_corrupt_pages)
