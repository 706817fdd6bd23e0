"""Typed serving tables: coercion to declared types and publishing.

Serving tables carry fixed column types (dates, int keys, bigint counts,
decimal(10,2) measures, decimal(12,2) totals, varchar(20) labels) and primary
keys.  A value that does not fit its type fails the load instead of becoming
null, and a duplicate or null key fails it as well.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.config import SERVING_TABLES
from meterlake.operators.quality import key_report


class ServingLoadError(RuntimeError):
    """A mart does not satisfy its serving table's keys."""


# Doubles beyond this magnitude (and NaN or infinities) never fit a serving decimal.
_DECIMAL_GUARD = 1e30


def _coerce(column: Column, name: str, target: T.DataType) -> Column:
    if isinstance(target, T.DecimalType):
        limit = 10 ** (target.precision - target.scale)
        x = column.cast("double")
        finite = F.abs(x) < F.lit(_DECIMAL_GUARD)
        # Casting a double to a decimal rounds its shortest decimal text half away
        # from zero (1.005 becomes 1.01), as loading the exported text would.
        rounded = F.when(finite, x).cast(T.DecimalType(38, target.scale))
        fits = x.isNull() | (finite & (F.abs(rounded) < F.lit(limit)))
        message = F.concat(F.lit(f"{name} does not fit decimal({target.precision},{target.scale}): "), x.cast("string"))
        return F.when(fits, rounded.cast(target)).otherwise(F.raise_error(message).cast(target))
    if isinstance(target, T.VarcharType):
        text = column.cast("string")
        fits = text.isNull() | (F.length(text) <= F.lit(target.length))
        message = F.concat(F.lit(f"{name} is longer than {target.length} characters: "), text)
        return F.when(fits, text).otherwise(F.raise_error(message).cast("string"))
    return column.cast(target)


def conform_serving(mart: DataFrame, schema: T.StructType) -> DataFrame:
    """Coerce a mart to its serving types, column by column, in serving order.

    Doubles are rounded half away from zero to the decimal's scale, on their
    shortest decimal text; a value too large for its precision, NaN or an
    infinity raises an error.  Varchar limits are checked.
    """
    return mart.select(*[_coerce(F.col(f.name), f.name, f.dataType).alias(f.name) for f in schema.fields])


def conform_all(marts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Every mart coerced to its own serving schema."""
    return {name: conform_serving(df, SERVING_TABLES[name][0]) for name, df in marts.items()}


def require_keys(marts: Mapping[str, DataFrame]) -> None:
    """Fail when a mart's serving key has duplicates or nulls."""
    for name, df in marts.items():
        row = key_report(name, df, SERVING_TABLES[name][1]).first()
        if not row["passed"]:
            raise ServingLoadError(
                f"{name}: {row['duplicate_keys']} duplicate and {row['null_keys']} null serving keys"
            )


def _ddl_type(dt: T.DataType) -> str:
    if isinstance(dt, T.VarcharType):
        return f"VARCHAR({dt.length})"
    return dt.simpleString().upper()


def table_ddl(schema: T.StructType) -> str:
    """Column list with declared types, as used in CREATE TABLE."""
    return ", ".join(f"{f.name} {_ddl_type(f.dataType)}" for f in schema.fields)


def publish_catalog_tables(
    spark: SparkSession, marts: Mapping[str, DataFrame], root: str, database: str = "serving"
) -> DataFrame:
    """Drop, recreate with declared types and fill one Spark table per mart.

    They have a ``database`` of their own, apart from the marts of the same
    names.  Tables are stored as Parquet under ``root``.  Keys are checked before the
    load, decimals and varchar limits during it (so bad data fails the load).
    Returns (table_name, row_count) of the loaded rows, in mart order.
    """
    require_keys(marts)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    counts = []
    for name, mart in marts.items():
        schema = SERVING_TABLES[name][0]
        qualified = f"{database}.{name}"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        location = f"{root.rstrip('/')}/{name}"
        spark.sql(f"CREATE TABLE {qualified} ({table_ddl(schema)}) USING parquet LOCATION '{location}'")
        conform_serving(mart, schema).write.insertInto(qualified, overwrite=True)
        counts.append((name, spark.table(qualified).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def publish_jdbc(
    marts: Mapping[str, DataFrame], url: str, properties: Mapping[str, str] | None = None
) -> None:
    """Replace one JDBC table per mart with declared column types.

    The table is dropped and recreated by the overwrite; keys are checked in
    Spark before anything is written.  Primary-key constraints themselves are
    the database's to declare (for example with a post-load ``ALTER TABLE``).
    """
    require_keys(marts)
    props = dict(properties or {})
    for name, mart in marts.items():
        schema = SERVING_TABLES[name][0]
        (
            conform_serving(mart, schema)
            .write.option("createTableColumnTypes", table_ddl(schema))
            .mode("overwrite")
            .jdbc(url, name, properties=props)
        )
