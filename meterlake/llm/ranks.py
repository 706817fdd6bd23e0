"""Gapless numbering of rows across partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from meterlake.session import reliable_checkpoint


def number_rows(df: DataFrame, order: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """Add ``position``: 0, 1, 2, ... in the order of ``order``, separately for each value of ``within``.

    Rows are range-partitioned by ``within`` and ``order``, so a group that holds
    most rows is spread over many tasks; each partition numbers its own rows and
    only the counts per partition and group are added up across partitions.
    Rows equal in every ordering column are numbered in any order.  ``within``
    columns must not be null.  The ranged rows are checkpointed (a second pass
    could draw other range bounds), so pass narrow rows.
    """
    keys = [*within, "_split"]
    ranged = reliable_checkpoint(
        df.repartitionByRange(*within, *order)
        .sortWithinPartitions(*within, *order)
        .withColumn("_split", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()),
        persist=False,
    )
    counts = ranged.groupBy(*keys).agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    earlier = W.partitionBy(*within).orderBy("_split").rowsBetween(W.unboundedPreceding, -1)
    starts = counts.select(*keys, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return ranged.join(starts, keys).withColumn("position", F.col("_row") + F.col("_shift")).drop("_split", "_row", "_shift")
