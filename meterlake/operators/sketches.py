"""Percentiles, distinct counts, heavy hitters and samples over processed trips.

Durations are whole seconds over 60 (both ends are cut to the second and a
kept trip lasts less than a day), so a day or month holds at most 86,399
distinct durations.  Exact percentiles therefore work on a duration
histogram: a partial aggregate counts (group, seconds) pairs, and a running
sum over at most 86,399 rows per group finds the ranks.  No group's trips
are ever gathered in one task, however hot the day.

The approximate queries use Spark's mergeable sketches (HyperLogLog++ and
the Greenwald-Khanna quantile summary), which keep a bounded state per group
and merge partial states across tasks, all in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.config import PICKUP
from meterlake.session import reliable_checkpoint


def _seconds(duration_minutes: Column) -> Column:
    return F.round(duration_minutes * F.lit(60.0)).cast("bigint")


def nearest_rank(n: Column, numerator: int, denominator: int) -> Column:
    """ceil(n * numerator / denominator) in exact integer arithmetic."""
    return ((n * F.lit(numerator) + F.lit(denominator - 1)) / F.lit(denominator)).cast("bigint")


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], seconds: Column, fractions: Sequence[tuple[str, int, int]]
) -> DataFrame:
    """Nearest-rank percentiles of a whole-second measure per group.

    ``fractions`` holds (output name, numerator, denominator); the result has
    the keys, ``n`` and one column of minutes per fraction.
    """
    hist = df.groupBy(*keys, seconds.alias("_sec")).agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.partitionBy(*keys).orderBy("_sec").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    ranked = hist.select(
        *keys,
        "_sec",
        F.sum("_cnt").over(running).alias("_upto"),
        F.sum("_cnt").over(whole).alias("n"),
    )
    picks = [
        F.min(F.when(nearest_rank(F.col("n"), num, den) <= F.col("_upto"), F.col("_sec"))).alias(name)
        for name, num, den in fractions
    ]
    out = ranked.groupBy(*keys).agg(F.first("n").alias("n"), *picks)
    return out.select(*keys, "n", *[(F.col(name) / F.lit(60.0)).alias(name) for name, _, _ in fractions])


def duration_percentiles_daily(processed: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of trip duration per pickup date."""
    dated = processed.select(F.to_date(PICKUP).alias("trip_date"), "trip_duration_minutes")
    pct = exact_percentiles(
        dated, ["trip_date"], _seconds(F.col("trip_duration_minutes")), [("median_minutes", 1, 2), ("p90_minutes", 9, 10)]
    )
    return pct.select("trip_date", F.col("n").cast("bigint").alias("trips"), "median_minutes", "p90_minutes").orderBy(
        "trip_date"
    )


# Relative accuracy of the quantile summary: ranks are off by at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_duration_quantiles_monthly(processed: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles and 99th percentile of trip duration per month (actual durations)."""
    q = F.percentile_approx("trip_duration_minutes", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (
        processed.groupBy("year", "month")
        .agg(q.alias("_q"))
        .select(
            "year",
            "month",
            F.col("_q")[0].alias("q25"),
            F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q75"),
            F.col("_q")[3].alias("q99"),
        )
        .orderBy("year", "month")
    )


# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_distinct_zone_pairs_daily(processed: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Trips and an estimate of distinct (pickup, dropoff) zone pairs per pickup date.

    A null id is a value of its own: the pair enters the sketch together with
    a null flag for each end, so (null, 5) and (5, null) stay different.
    """
    pu, do = F.col("pulocationid"), F.col("dolocationid")
    pair = F.struct(pu, pu.isNull(), do, do.isNull())
    return (
        processed.groupBy(F.to_date(PICKUP).alias("trip_date"))
        .agg(F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(pair, rsd).cast("bigint").alias("distinct_pairs_est"))
        .orderBy("trip_date")
    )


HEAVY_SHARE = (1, 100)  # a zone is heavy when its trips exceed 1% of the month's


def approx_top_pickup_zones(processed: DataFrame, share: tuple[int, int] = HEAVY_SHARE) -> DataFrame:
    """Heavy pickup zones of each month, in one pass over the trips.

    Each task pre-aggregates its rows to one count per (month, zone) and the
    partial counts are merged by month; the reported counts are exact, which
    is within any error bound.  A zone is reported when its trips exceed the
    given share of the month's trips.
    """
    num, den = share
    per_zone = processed.groupBy("year", "month", "pulocationid").agg(F.count(F.lit(1)).alias("est_trips"))
    month_total = F.sum("est_trips").over(Window.partitionBy("year", "month"))
    return (
        per_zone.withColumn("_n", month_total)
        .where(F.col("pulocationid").isNotNull() & (F.col("est_trips") * F.lit(den) > F.col("_n") * F.lit(num)))
        .select("year", "month", "pulocationid", "est_trips")
        .orderBy("year", "month", F.col("est_trips").desc(), "pulocationid")
    )


def drawn(df: DataFrame, fraction: float, seed: int, row_id: Sequence[str] = ()) -> Column:
    """Whether a row is in the sample: a hash of ``row_id`` and the seed decides, not the row's partition.

    Without ``row_id`` the whole row is hashed, and exact repeats are drawn together.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must lie in (0, 1]")
    steps = 1 << 40
    return F.pmod(F.xxhash64(*(row_id or df.columns), F.lit(seed)), F.lit(steps)) < F.lit(round(fraction * steps))


def sample_trips(processed: DataFrame, fraction: float = 0.01, seed: int = 42, row_id: Sequence[str] = ()) -> DataFrame:
    """A reproducible Bernoulli sample: each row kept with probability ``fraction``.

    The same seed draws the same rows whatever the splits and the number of
    cores (see :func:`drawn`).  The ``row_id`` columns are left out of the result.
    """
    return processed.where(drawn(processed, fraction, seed, row_id)).drop(*row_id)


def approx_trip_sample_stats(
    processed: DataFrame, fraction: float = 0.01, seed: int = 42, row_id: Sequence[str] = ()
) -> DataFrame:
    """Monthly trip count and mean fare estimated from a Bernoulli sample of the trips.

    Each row is drawn into the sample independently with probability
    ``fraction`` (see :func:`drawn`), and one
    aggregate per month keeps only the drawn rows' count and fares:
    est_trips = drawn rows / fraction, est_mean_fare = mean fare of the drawn
    rows.  Sampling in Spark reads every row anyway, so drawing inside the
    aggregate costs no extra pass and also gives every month a row.  A month
    whose draw holds no fare borrows the mean fare of the whole sample.

    The monthly aggregate (one row per month) is checkpointed, so pooling the
    sample mean reads it, not the trips, a second time.
    """
    draws = processed.select("year", "month", "fare_amount", drawn(processed, fraction, seed, row_id).alias("_drawn"))
    fare = F.when(F.col("_drawn"), F.col("fare_amount"))
    monthly = reliable_checkpoint(
        draws.groupBy("year", "month").agg(
            F.count_if(F.col("_drawn")).alias("_k"),
            F.sum(fare).alias("_fare_sum"),
            F.count(fare).alias("_fare_n"),
        )
    )
    pooled = monthly.agg((F.sum("_fare_sum") / F.sum("_fare_n")).alias("m")).first()["m"]
    own_mean = F.col("_fare_sum") / F.col("_fare_n")
    return monthly.select(
        "year",
        "month",
        F.round(F.col("_k") / F.lit(fraction)).cast("bigint").alias("est_trips"),
        F.when(F.col("_fare_n") > 0, own_mean).otherwise(F.lit(pooled).cast("double")).alias("est_mean_fare"),
    ).orderBy("year", "month")
