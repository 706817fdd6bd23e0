"""Audits of the raw input and of what the cleaning job drops.

Every audit is a grouped aggregate keyed by file, reason or value, with
partial aggregation before the shuffle; the exact-repeat audits group by the
whole row, where a hot repeated row collapses inside each task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.config import PICKUP, RULES, SOURCE_FILE, CleaningRules
from meterlake.functions import file_name_month
from meterlake.operators.cleaning import REASONS, passenger_predicate


def rejection_reasons_by_file(quarantined: DataFrame) -> DataFrame:
    """Rejected rows per source file and reason (files or reasons without rejects have no row)."""
    return (
        quarantined.groupBy(SOURCE_FILE, "reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
        .orderBy(SOURCE_FILE, "reason")
    )


def late_arriving_trips(rows_read: DataFrame) -> DataFrame:
    """Trips delivered in a file named for a later month than their pickup.

    Only files whose name holds 'YYYY-MM' right after the last '_' take part.
    """
    labelled = rows_read.where(F.col(PICKUP).isNotNull()).select(
        SOURCE_FILE, PICKUP, file_name_month(SOURCE_FILE).alias("_f")
    )
    file_index = F.col("_f.file_year") * 12 + F.col("_f.file_month")
    pickup_index = F.year(PICKUP) * 12 + F.month(PICKUP)
    return labelled.where(F.col("_f.file_year").isNotNull() & (pickup_index < file_index)).select(
        SOURCE_FILE,
        PICKUP,
        F.col("_f.file_year").cast("int").alias("file_year"),
        F.col("_f.file_month").cast("int").alias("file_month"),
        (file_index - pickup_index).cast("int").alias("months_late"),
    )


def duplicate_trip_report(rows_read: DataFrame) -> DataFrame:
    """Per source file: rows, distinct rows and extra exact copies.

    Rows are equal when every conformed column is equal, nulls with nulls and
    NaN with NaN (Spark's grouping normalizes NaN and signed zero).
    """
    per_row = rows_read.groupBy(*rows_read.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(SOURCE_FILE)
        .agg(
            F.sum("_copies").cast("bigint").alias("total_rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        )
        .withColumn("extra_copies", F.col("total_rows") - F.col("distinct_rows"))
        .orderBy(SOURCE_FILE)
    )


def dedupe_trips(processed: DataFrame) -> DataFrame:
    """Processed trips with exact repeated rows reduced to one copy."""
    return processed.dropDuplicates()


def passenger_count_distribution(rows_read: DataFrame, rules: CleaningRules = RULES) -> DataFrame:
    """Raw passenger counts (null is a group) with rows and whether the cleaning job accepts them."""
    return (
        rows_read.groupBy("passenger_count")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("valid", F.coalesce(passenger_predicate(rules), F.lit(False)))
        .orderBy(F.col("passenger_count").asc_nulls_last())
    )


def file_volume_profile(discovered: DataFrame, classified: DataFrame) -> DataFrame:
    """Per discovered file: rows read, rows kept, first and last non-null pickup.

    The classified rows are aggregated once per file before the (small) join with
    the file list, so no trip row is ever shuffled.
    """
    read = classified.groupBy(F.col(SOURCE_FILE).alias("file_name")).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("reason").isNull()).alias("rows_kept"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
    )
    return discovered.select("file_name").distinct().join(read, "file_name", "left").select(
        "file_name",
        F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce("rows_kept", F.lit(0)).cast("bigint").alias("rows_kept"),
        "first_pickup",
        "last_pickup",
    ).orderBy("file_name")


def unreadable_files(discovered: DataFrame, rows_read: DataFrame) -> DataFrame:
    """Discovered files that no trip row names: they are skipped and reported."""
    named = rows_read.select(F.col(SOURCE_FILE).alias("_name")).distinct()
    return discovered.join(named, discovered["file_name"] == named["_name"], "left_anti")


def rejection_reasons_by_month(classified: DataFrame) -> DataFrame:
    """Rows read, and rows rejected per rule, for each pickup year and month.

    One grouped aggregate over the classified rows, pivoted over the known
    rules, so the shuffle carries one small row per task and month.  Rows
    without a pickup time count under a null year and month.
    """
    month = [F.year(PICKUP).cast("int").alias("year"), F.month(PICKUP).cast("int").alias("month")]
    reason = F.col("reason")
    counts = [F.count_if(reason == F.lit(r)).alias(r) for r in REASONS]
    return (
        classified.groupBy(*month)
        .agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(reason.isNotNull()).alias("rejected"), *counts)
        .orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())
    )
