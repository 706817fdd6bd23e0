"""From raw documents to shards of training text, one stage after the other.

Each stage takes a session, the documents that the stage before kept and the
folder of input tables.  All but the last return documents in the same columns;
the last one lists where each document goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.llm import decontamination, mixing, near_duplicates, quality, sharding
from meterlake.session import scratch_dir
from meterlake.sources.tables import read_table

# Texts are long, so Python workers get fewer rows at a time than Spark's default.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    spark.conf.set(BATCH_ROWS, "1000")
    judged = quality.judge_quality(docs, read_table(spark, folder, "labels"))
    return judged.where("keep").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    spark.conf.set(BATCH_ROWS, "1000")
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without items of the benchmark."""
    return decontamination.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that each source reaches its weight."""
    return mixing.mix_sources(docs).select(*docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shard and slot of every document."""
    return sharding.balanced_shards(docs)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_by_source),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``, each written before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    out = scratch_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
