"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, places: int = 2) -> Column:
    """Round a double half away from zero on its shortest decimal text.

    1.005 rounds to 1.01 and -2.675 to -2.68, as the printed values suggest.
    For sums and means use :func:`mean_half_away` and :func:`sum_half_away`,
    which round the exact result instead of a double.  NaN, infinities and
    magnitudes beyond 1e30 pass through unchanged.
    """
    x = col_or_name(c).cast("double")
    rounded = x.cast(f"decimal(38,{places})").cast("double")
    return F.when(F.abs(x) < F.lit(1e30), rounded).otherwise(x)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch of a wall-clock timestamp, cut down."""
    return F.unix_timestamp(col_or_name(ts))


def duration_minutes(pickup: Column | str, dropoff: Column | str) -> Column:
    """Minutes between two times, each first cut down to its whole second."""
    return (epoch_seconds(dropoff) - epoch_seconds(pickup)) / F.lit(60.0)


def day_of_week_sunday0(ts: Column | str) -> Column:
    """Day of the week with Sunday as 0 and Saturday as 6."""
    return (F.dayofweek(col_or_name(ts)) - F.lit(1)).cast("int")


def day_type(dow_sunday0: Column | str) -> Column:
    return F.when(col_or_name(dow_sunday0).isin(0, 6), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def base_name(path: Column | str) -> Column:
    """Text after the last '/' of a path or object key."""
    return F.substring_index(col_or_name(path), "/", -1)


def _whole_number(text: Column) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]{1,9}$"), trimmed.cast("int"))


def file_name_year(name: Column | str) -> Column:
    """Year encoded in a raw file name, or null.

    The year is the text between the last '_' and the following '-' when that
    text is a whole number: ``fleet_trips_2022-07-a.parquet`` gives 2022,
    ``fleet_trips_latest-a.parquet`` gives null.
    """
    tail = F.substring_index(col_or_name(name), "_", -1)
    return _whole_number(F.substring_index(tail, "-", 1))


def file_name_month(name: Column | str) -> Column:
    """(year, month) date label 'YYYY-MM' right after the last '_', as a struct.

    Both fields are null unless the name carries four digits, '-' and two
    digits there.
    """
    tail = F.substring_index(col_or_name(name), "_", -1)
    year = F.regexp_extract(tail, r"^([0-9]{4})-([0-9]{2})", 1)
    month = F.regexp_extract(tail, r"^([0-9]{4})-([0-9]{2})", 2)
    ok = year != F.lit("")
    return F.struct(
        F.when(ok, year.cast("int")).alias("file_year"),
        F.when(ok, month.cast("int")).alias("file_month"),
    )


def year_start(year: int) -> Column:
    """Midnight of 1 January of ``year`` as a wall-clock timestamp literal."""
    return F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


# Exact decimal type for sums that are rounded afterwards.  Six decimals keep
# every intermediate of ratio_half_away inside Spark's 38-digit decimals
# without any automatic loss of scale.
EXACT_DECIMAL = "decimal(20,6)"


def exact_sum(c: Column | str) -> Column:
    """Sum as an exact decimal: the same result in any order of addition."""
    return F.sum(col_or_name(c).cast(EXACT_DECIMAL))


def ratio_half_away(total: Column, count: Column, places: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``places``, computed exactly.

    ``total`` must be an exact decimal (see :func:`exact_sum`) and ``count`` a
    whole number.  The rounding is an exact integer division, so a mean that
    sits exactly on a tie (29.89 over 14 trips is 2.135) always rounds away
    from zero, whatever the order in which partial sums were merged.  Null
    when ``count`` is 0.
    """
    k = 10**places
    n = count.cast("decimal(20,0)")
    a = F.abs(total) * F.lit(2 * k).cast(f"decimal({len(str(2 * k))},0)") + n
    b = n * F.lit(2).cast("decimal(1,0)")
    q = ((a - F.pmod(a, b)) / b).cast("bigint")
    return F.when(count > 0, F.signum(total) * q.cast("double") / F.lit(float(k)))


def mean_half_away(c: Column | str, places: int = 2) -> Column:
    """Aggregate: exact mean of the non-null values, rounded half away from zero."""
    column = col_or_name(c)
    return ratio_half_away(exact_sum(column), F.count(column), places)


def speed_sum(c: Column | str) -> Column:
    """Aggregate: sum of speeds, which are quotients and need more decimals than measured values."""
    return F.sum(col_or_name(c).cast("decimal(22,15)"))


def speed_mean(total: Column, count: Column, places: int = 2) -> Column:
    """Mean of a :func:`speed_sum` rounded half away from zero.

    Quotients are cut off after 15 decimals.  Rounding their sum to 9 brings a mean
    that lies on a tie back there: five speeds of 6.02 / 0.6 and one of 5.99 / 0.6
    average 10.025, which gives 10.03.
    """
    return ratio_half_away(F.round(total, 9), count, places)


def exact_seconds(minutes: Column | str) -> Column:
    """Sum of durations given in minutes, as whole seconds.

    Durations are whole seconds, which minutes in decimals would cut off.
    """
    return F.sum(F.round(col_or_name(minutes) * 60).cast("bigint")).cast("decimal(20,0)")


def mean_minutes_half_away(minutes: Column | str, places: int = 2) -> Column:
    """Aggregate: exact mean of durations in minutes, rounded half away from zero."""
    return ratio_half_away(exact_seconds(minutes), F.count(col_or_name(minutes)) * 60, places)


def sum_half_away(c: Column | str, places: int = 2) -> Column:
    """Aggregate: exact sum rounded half away from zero, as a double."""
    return F.round(exact_sum(c), places).cast("double")
