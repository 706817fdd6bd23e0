"""Reading what the jobs wrote: the processed lake and the CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.sinks.serving import conform_serving


class NoOutputFiles(RuntimeError):
    """The processed folder holds no Parquet data file."""


def scan_partitioned(
    spark: SparkSession, root: str, years: tuple[int, int] | None = None, months: tuple[int, int] | None = None
) -> DataFrame:
    """The processed trips with ``year`` and ``month`` taken from the directory names.

    Filters on the partition columns prune whole directories at planning
    time, so a month range reads only the matching folders.
    """
    df = spark.read.option("basePath", root).parquet(root)
    if years is not None:
        df = df.where(F.col("year").between(*years))
    if months is not None:
        df = df.where(F.col("month").between(*months))
    return df


def parquet_file_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of data files ending in '.parquet' under ``root`` (metadata only)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(root)
        .select("path")
    )
    return files.agg(F.count(F.lit(1)).alias("file_count"))


def verify_output(spark: SparkSession, root: str) -> DataFrame:
    """One row (row_count, file_count) for the processed folder; fails on zero files.

    Rows are counted from the Parquet footers, files from the folder listing.
    """
    file_count = parquet_file_count(spark, root).first()["file_count"]
    if file_count == 0:
        raise NoOutputFiles(f"no Parquet data files under {root}")
    rows = spark.read.parquet(root).count()
    return spark.createDataFrame([(rows, file_count)], "row_count bigint, file_count bigint")


def wire_schema(schema: T.StructType) -> T.StructType:
    """The text-level schema of an export: decimals travel as doubles, varchars as strings."""
    fields = []
    for f in schema.fields:
        dt = f.dataType
        if isinstance(dt, T.DecimalType):
            dt = T.DoubleType()
        elif isinstance(dt, (T.VarcharType, T.CharType)):
            dt = T.StringType()
        fields.append(T.StructField(f.name, dt, True))
    return T.StructType(fields)


def load_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load an exported CSV by position into the declared serving types, skipping header lines.

    Fields are parsed by position (header names are not trusted) in
    FAILFAST mode, so a field that does not parse or a line with the wrong
    number of fields fails the load.  Measures are read as the doubles that
    were exported (Spark writes the shortest text that reads back to the
    same double) and then coerced exactly like the serving load does.
    """
    raw = (
        spark.read.schema(wire_schema(schema))
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return conform_serving(raw, schema)
