"""Zone analytics: demand per zone, borough and hour, origin-destination flows.

Pickup zones are heavily skewed (one airport zone can hold a large share of
all trips), so every query here aggregates trips by zone first, with partial
aggregation inside each task, and only then joins the zone dimension.  The
join therefore sees at most one row per zone (and day or month), never the
trip rows, and a hot zone cannot overload a reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.config import PICKUP
from meterlake.functions import broadcast_if_small, mean_half_away, mean_minutes_half_away, safe_ratio, sum_half_away
from meterlake.session import reliable_checkpoint

ZONE_ROWS_LIMIT = 100_000  # the zone dimension is broadcast only below this size
AIRPORT_SERVICE_ZONE = "Airports"


def _zones(zones: DataFrame) -> DataFrame:
    return broadcast_if_small(zones, ZONE_ROWS_LIMIT)


def trips_by_pickup_zone(processed: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, rounded mean distance and revenue per pickup zone, named from the zone table."""
    per_zone = processed.groupBy(F.col("pulocationid").alias("location_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        mean_half_away("trip_distance").alias("avg_distance"),
        sum_half_away("total_amount").alias("revenue"),
    )
    names = _zones(zones.select(F.col("location_id").alias("_id"), "borough", "zone"))
    joined = per_zone.join(names, per_zone["location_id"] == names["_id"], "left")
    return joined.select("location_id", "borough", "zone", "trips", "avg_distance", "revenue").orderBy(
        F.col("location_id").asc_nulls_last()
    )


def unknown_zone_trips(processed: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone ids used by trips but missing from the zone table, with pickup and dropoff counts."""
    ends = processed.select(
        F.inline(
            F.array(
                F.struct(F.col("pulocationid").alias("location_id"), F.lit(1).alias("_pu"), F.lit(0).alias("_do")),
                F.struct(F.col("dolocationid").alias("location_id"), F.lit(0).alias("_pu"), F.lit(1).alias("_do")),
            )
        )
    ).where(F.col("location_id").isNotNull())
    counts = ends.groupBy("location_id").agg(
        F.sum("_pu").cast("bigint").alias("as_pickup"), F.sum("_do").cast("bigint").alias("as_dropoff")
    )
    known = _zones(zones.select(F.col("location_id").alias("_id")))
    return counts.join(known, counts["location_id"] == known["_id"], "left_anti").orderBy("location_id")


def borough_daily_demand(processed: DataFrame, zones: DataFrame) -> DataFrame:
    """Daily pickups and passengers per borough; unknown zones count under 'Unknown'."""
    per_zone_day = processed.groupBy(F.to_date(PICKUP).alias("trip_date"), "pulocationid").agg(
        F.count(F.lit(1)).alias("_trips"), F.sum("passenger_count").alias("_passengers")
    )
    names = _zones(zones.select(F.col("location_id").alias("_id"), "borough"))
    joined = per_zone_day.join(names, per_zone_day["pulocationid"] == names["_id"], "left")
    return (
        joined.groupBy("trip_date", F.coalesce(F.col("borough"), F.lit("Unknown")).alias("borough"))
        .agg(F.sum("_trips").cast("bigint").alias("trips"), F.sum("_passengers").alias("passengers"))
        .orderBy("trip_date", "borough")
    )


def zone_hourly_load(processed: DataFrame) -> DataFrame:
    """Pickups per zone and wall-clock hour, with the hour's share of the zone's trips.

    The share's denominator is a window over the aggregated rows of one zone
    (at most 24), so even the busiest zone costs a 24-row window.
    """
    per_hour = processed.groupBy("pulocationid", F.hour(PICKUP).cast("int").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    zone_total = F.sum("trips").over(Window.partitionBy("pulocationid"))
    return per_hour.withColumn("share", safe_ratio(F.col("trips"), zone_total)).orderBy(
        F.col("pulocationid").asc_nulls_last(), "pickup_hour"
    )


def zone_pair_flows(processed: DataFrame) -> DataFrame:
    """Origin-destination matrix: trips, rounded mean duration and fare per ordered zone pair."""
    return (
        processed.groupBy("pulocationid", "dolocationid")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            mean_minutes_half_away("trip_duration_minutes").alias("avg_duration"),
            mean_half_away("fare_amount").alias("avg_fare"),
        )
        .orderBy(F.col("pulocationid").asc_nulls_last(), F.col("dolocationid").asc_nulls_last())
    )


def top_zone_pairs_per_month(processed: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` busiest zone pairs of each month; ties by pickup then dropoff id (nulls last)."""
    pairs = processed.groupBy("year", "month", "pulocationid", "dolocationid").agg(F.count(F.lit(1)).alias("trips"))
    order = Window.partitionBy("year", "month").orderBy(
        F.col("trips").desc(), F.col("pulocationid").asc_nulls_last(), F.col("dolocationid").asc_nulls_last()
    )
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(
        "year", "month", F.col("rank").cast("int").alias("rank"), "pulocationid", "dolocationid", "trips"
    ).orderBy("year", "month", "rank")


def airport_trip_share(processed: DataFrame, zones: DataFrame) -> DataFrame:
    """Per month: trips, pickups at airport zones and their share."""
    per_zone = processed.groupBy("year", "month", "pulocationid").agg(F.count(F.lit(1)).alias("_trips"))
    airports = _zones(
        zones.where(F.col("service_zone") == AIRPORT_SERVICE_ZONE).select(F.col("location_id").alias("_id")).distinct()
    ).withColumn("_airport", F.lit(True))
    flagged = per_zone.join(airports, per_zone["pulocationid"] == airports["_id"], "left")
    return (
        flagged.groupBy("year", "month")
        .agg(
            F.sum("_trips").cast("bigint").alias("trips"),
            F.coalesce(F.sum(F.when(F.col("_airport"), F.col("_trips"))), F.lit(0)).cast("bigint").alias("airport_trips"),
        )
        .withColumn("airport_share", safe_ratio(F.col("airport_trips"), F.col("trips")))
        .orderBy("year", "month")
    )


def zone_flow_rank(
    processed: DataFrame, damping: float = 0.85, tolerance: float = 1e-13, max_iterations: int = 300
) -> DataFrame:
    """Random-walk importance of zones in the trip-flow graph (PageRank with trip weights).

    Nodes are the zone ids seen at either end of a trip; an edge a->b weighs
    the trips from a to b (self-loops kept).  A zone without outgoing trips
    spreads its score evenly over all zones.  Scores sum to 1.

    The graph is aggregated from the trips once (at most one row per zone
    pair) and every iteration is a join and a grouped sum over it.  Each
    iteration's scores are written with a reliable checkpoint, which cuts the
    lineage so a lost executor recomputes one iteration, not all of them.
    Only two scalars per iteration (the sinks' mass and the largest change)
    come back to the driver.  Scores that have not settled within
    ``max_iterations`` are an error.
    """
    spark = processed.sparkSession
    trips = processed.select("pulocationid", "dolocationid")
    edges = (
        trips.where(F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull())
        .groupBy(F.col("pulocationid").alias("src"), F.col("dolocationid").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    transitions = reliable_checkpoint(
        edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    )
    ends = trips.select(
        F.explode(F.array(F.col("pulocationid"), F.col("dolocationid"))).alias("id")
    ).where(F.col("id").isNotNull())
    nodes = reliable_checkpoint(
        ends.distinct()
        .join(out_weight.select(F.col("src").alias("id"), F.lit(False).alias("sink")), "id", "left")
        .select("id", F.coalesce("sink", F.lit(True)).alias("sink"))
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "location_id bigint, score double")
    ranks = nodes.select("id", "sink", F.lit(1.0 / n).alias("s"))
    sink_mass = ranks.agg(F.sum(F.when(F.col("sink"), F.col("s")))).first()[0] or 0.0
    for _ in range(max_iterations):
        contrib = (
            transitions.join(ranks.select(F.col("id").alias("src"), "s"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("p") * F.col("s")).alias("c"))
        )
        base = (1.0 - damping) / n + damping * sink_mass / n
        new = reliable_checkpoint(
            nodes.join(contrib, nodes["id"] == contrib["dst"], "left").select(
                "id", "sink", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("s")
            ),
            persist=False,
        )
        stats = (
            new.join(ranks.select("id", F.col("s").alias("old")), "id")
            .agg(
                F.sum(F.when(F.col("sink"), F.col("s"))).alias("mass"),
                F.max(F.abs(F.col("s") - F.col("old"))).alias("delta"),
            )
            .first()
        )
        ranks, sink_mass = new, stats["mass"] or 0.0
        if stats["delta"] is not None and stats["delta"] < tolerance:
            break
    else:
        raise RuntimeError(f"zone scores still change by {stats['delta']:g} after {max_iterations} iterations")
    return ranks.select(F.col("id").cast("bigint").alias("location_id"), F.col("s").alias("score")).orderBy(
        "location_id"
    )
