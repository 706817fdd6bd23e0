"""Spark session settings and shared work folders.

Durations and calendar fields are wall-clock values, so the session time zone
is pinned to UTC; zone-aware inputs then convert predictably.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Coalesce shuffle partitions to the advisory size (64 MB by default) instead of
    # keeping many tiny ones; the setting Spark recommends for production.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Processed Parquet is read back with its own year/month directories.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "meterlake",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    On a cluster leave ``master`` unset so that spark-submit decides; set
    ``shuffle_partitions`` to roughly the total executor cores times two or
    three, and let adaptive execution coalesce small partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    pin_session(spark)
    return spark


def pin_session(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs depend on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name a folder every executor can reach.  Only a local
    session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterlake-ckpt-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run's outputs."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path of ``path`` when it is local, else None."""
    if path.startswith("file:"):
        path = path[len("file:") :]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return os.path.abspath(path)


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def reliable_checkpoint(df: DataFrame, persist: bool = True) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return it with its lineage cut.

    The folder is the session's ``spark.checkpoint.dir`` (see
    :func:`checkpoint_root`), so a lost executor rereads the written data
    instead of recomputing everything before it.  With ``persist`` the rows
    are kept while the checkpoint is written, so the plan behind them runs
    once, not once to count and again to write; a plan that ends in a
    shuffle can skip it, since the rewrite then rereads the shuffle output.
    The shuffle files behind the written rows are deleted as soon as they are
    not needed, so that a job of many steps does not keep all of them on disk.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        rows = df.select("*")  # the setting holds for plans made under it
        if not persist:
            return rows.checkpoint(eager=True)
        persisted = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return persisted.checkpoint(eager=True)
        finally:
            persisted.unpersist()
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
