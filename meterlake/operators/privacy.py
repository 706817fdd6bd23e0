"""Trip flows in which no passenger can be singled out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.joins import broadcast_if_small
from meterlake.session import reliable_checkpoint

# A published row covers at least so many trips.
LEAST_TRIPS = 10
# What each round groups by besides year and month, finest first.
ROUNDS = (
    ("pulocationid", "dolocationid", "pickup_borough", "dropoff_borough"),
    ("pulocationid", "pickup_borough", "dropoff_borough"),
    ("pickup_borough", "dropoff_borough"),
)


def publish_private_trips(trips: DataFrame, zones: DataFrame, least: int = LEAST_TRIPS) -> DataFrame:
    """Monthly flows between zones, each of at least ``least`` trips, in as much detail as possible.

    Flows too small between two zones are merged by dropoff borough, and those still too
    small by both boroughs (``detail`` 1 to 3); what is left then stays unpublished.  No
    trip is in two rows.  Zones that are null or unknown belong to borough 'Unknown'.
    ``trips`` must hold each trip once.

    The trips are read and grouped once by month and zone pair; the coarser rounds add up
    those sums.
    """
    sums = [F.sum(c).alias(c) for c in ("trips", "distance", "duration")]
    pairs = trips.groupBy("year", "month", "pulocationid", "dolocationid").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("trip_distance").alias("distance"), F.sum("trip_duration_minutes").alias("duration")
    )
    for end, zone in (("pickup", "pulocationid"), ("dropoff", "dolocationid")):
        names = broadcast_if_small(zones.select(F.col("location_id").alias(zone), F.col("borough").alias(f"{end}_borough")))
        pairs = pairs.join(names, zone, "left").fillna("Unknown", [f"{end}_borough"])
    left = reliable_checkpoint(pairs)
    published = []
    for detail, columns in enumerate(ROUNDS, 1):
        groups = left.groupBy("year", "month", *columns).agg(*sums)
        published.append(groups.where(F.col("trips") >= least).withColumn("detail", F.lit(detail)))
        left = groups.where(F.col("trips") < least)
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), published)
    return rows.select(
        "detail", "year", "month", *ROUNDS[0], "trips",
        (F.col("distance") / F.col("trips")).alias("avg_distance"), (F.col("duration") / F.col("trips")).alias("avg_duration"),
    )
