"""What each raw column holds, year by year, to notice how file layouts drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.config import SOURCE_FILE
from meterlake.functions import file_name_year


# Where a value is held while equal ones are counted: in its own type, or else as text.
SLOTS = {"number": "double", "whole": "bigint", "moment": "timestamp_ntz", "text": "string"}
SLOT_OF_TYPE = {"double": "number", "bigint": "whole", "int": "whole", "timestamp_ntz": "moment"}


def profile_raw_columns(trips: DataFrame) -> DataFrame:
    """Rows, nulls, NaNs, distinct values and range of every column per delivery year.

    ``trips`` are conformed rows with their source_file, whose name gives file_year
    (null without one).  Text is compared exactly; NaN is one value and -0.0 equals
    0.0.  Only number columns have a least and a greatest value.

    Each row is turned into one (column, value) pair per column, and equal pairs are
    counted before the shuffle, so one grouping counts the distinct values of all
    columns exactly.  The year is read from the file name before that, once per row.
    """
    kinds = {name: kind for name, kind in trips.dtypes if name != SOURCE_FILE}

    def pair(position: int, name: str) -> Column:
        own = SLOT_OF_TYPE.get(kinds[name], "text")
        held = [(F.col(name) if slot == own else F.lit(None)).cast(kind).alias(slot) for slot, kind in SLOTS.items()]
        return F.struct(F.lit(position).alias("position"), *held)

    pairs = F.array(*[pair(i, name) for i, name in enumerate(kinds)])
    dated = trips.select(file_name_year(SOURCE_FILE).alias("file_year"), pairs.alias("pairs")).select("file_year", F.inline("pairs"))
    counted = dated.groupBy("file_year", "position", *SLOTS).agg(F.count("*").alias("n"))

    given = reduce(Column.__or__, [F.col(slot).isNotNull() for slot in SLOTS])
    nan = F.isnan("number")
    number = F.coalesce(F.when(~nan, F.col("number")), F.col("whole").cast("double"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    profile = counted.groupBy("file_year", "position").agg(
        F.sum("n").alias("rows"),
        total(~given).alias("nulls"),
        total(nan).alias("nans"),
        F.count_if(given).alias("distinct_values"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
    )
    column_name = F.get(F.array(*map(F.lit, kinds)), "position").alias("column_name")
    return profile.select("file_year", column_name, "rows", "nulls", "nans", "distinct_values", "min_value", "max_value")
