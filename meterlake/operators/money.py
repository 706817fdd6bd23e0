"""Fare, tip and revenue analytics over processed trips.

All of them are single grouped aggregates with partial aggregation; shares
are computed over the aggregated rows (a handful per month or hour).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.config import PICKUP, SOURCE_FILE
from meterlake.functions import safe_ratio, sum_half_away

# Charge components that make up a trip's total, in the order they are added.
CHARGE_COMPONENTS: tuple[str, ...] = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
CARD_PAYMENT = 1
RECONCILE_TOLERANCE = 0.01


def revenue_by_payment_month(processed: DataFrame) -> DataFrame:
    """Monthly money totals per payment type (null type is its own group), rounded to cents."""
    return (
        processed.groupBy("year", "month", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            sum_half_away("fare_amount").alias("fare"),
            sum_half_away("tip_amount").alias("tips"),
            sum_half_away("tolls_amount").alias("tolls"),
            sum_half_away("total_amount").alias("total"),
        )
        .orderBy("year", "month", F.col("payment_type").asc_nulls_last())
    )


def tip_rate_by_hour(processed: DataFrame) -> DataFrame:
    """Card trips per pickup hour: share tipped and mean tip as a fraction of the fare."""
    card = processed.where((F.col("payment_type") == CARD_PAYMENT) & (F.col("fare_amount") > 0))
    return (
        card.groupBy(F.hour(PICKUP).cast("int").alias("pickup_hour"))
        .agg(
            F.count(F.lit(1)).alias("card_trips"),
            F.count_if(F.col("tip_amount") > 0).alias("_tipped"),
            F.avg(F.col("tip_amount") / F.col("fare_amount")).alias("mean_tip_rate"),
        )
        .select(
            "pickup_hour",
            "card_trips",
            safe_ratio(F.col("_tipped"), F.col("card_trips")).alias("tipped_share"),
            "mean_tip_rate",
        )
        .orderBy("pickup_hour")
    )


def charge_parts() -> Column:
    """Sum of the charge components of a trip, a null component counting as 0."""
    total = F.coalesce(F.col(CHARGE_COMPONENTS[0]), F.lit(0.0))
    for name in CHARGE_COMPONENTS[1:]:
        total = total + F.coalesce(F.col(name), F.lit(0.0))
    return total


def fare_reconciliation(processed: DataFrame, tolerance: float = RECONCILE_TOLERANCE) -> DataFrame:
    """Trips whose total differs from the sum of its charges by more than ``tolerance``."""
    with_parts = processed.select(SOURCE_FILE, PICKUP, "pulocationid", "total_amount", charge_parts().alias("parts"))
    gap = F.col("total_amount") - F.col("parts")
    return with_parts.where(F.abs(gap) > F.lit(tolerance)).select(
        SOURCE_FILE, PICKUP, "pulocationid", "total_amount", "parts", gap.alias("gap")
    )


def vendor_monthly_share(processed: DataFrame) -> DataFrame:
    """Each vendor's trips and share of its month (null vendor is its own group)."""
    per_vendor = processed.groupBy("year", "month", "vendorid").agg(F.count(F.lit(1)).alias("trips"))
    month_total = F.sum("trips").over(Window.partitionBy("year", "month"))
    return per_vendor.withColumn("share", safe_ratio(F.col("trips"), month_total)).orderBy(
        "year", "month", F.col("vendorid").asc_nulls_last()
    )


def fare_regression_model(processed: DataFrame) -> DataFrame:
    """Least-squares fit fare = b0 + b1 * distance + b2 * duration over trips with a positive fare.

    One pass computes the means and the (co)variances with Spark's mergeable,
    numerically stable moment aggregates; the 2x2 normal equations on the
    centred moments are then solved as column expressions on that one row.
    r2 = 1 - SSE/SST.
    """
    train = processed.where(F.col("fare_amount").isNotNull() & (F.col("fare_amount") > 0)).select(
        F.col("trip_distance").alias("x1"), F.col("trip_duration_minutes").alias("x2"), F.col("fare_amount").alias("y")
    )
    m = train.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("x1").alias("m1"),
        F.avg("x2").alias("m2"),
        F.avg("y").alias("my"),
        F.var_pop("x1").alias("s11"),
        F.var_pop("x2").alias("s22"),
        F.covar_pop("x1", "x2").alias("s12"),
        F.covar_pop("x1", "y").alias("s1y"),
        F.covar_pop("x2", "y").alias("s2y"),
        F.var_pop("y").alias("syy"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    # A singular system (a constant or collinear regressor) gives null coefficients.
    b1 = F.try_divide(F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y"), det)
    b2 = F.try_divide(F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y"), det)
    solved = m.select("*", b1.alias("b1"), b2.alias("b2"))
    b0 = F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")
    r2 = F.try_divide(F.col("b1") * F.col("s1y") + F.col("b2") * F.col("s2y"), F.col("syy"))
    return solved.select(
        b0.alias("intercept"),
        F.col("b1").alias("per_mile"),
        F.col("b2").alias("per_minute"),
        F.col("rows").cast("bigint").alias("rows"),
        r2.alias("r2"),
    )
