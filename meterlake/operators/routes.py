"""Fastest chains of observed trips between zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.config import DROPOFF, PICKUP
from meterlake.functions import epoch_seconds
from meterlake.functions.joins import broadcast_if_small
from meterlake.session import reliable_checkpoint


def zone_links(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Lower median travel time, in whole seconds, from each zone to each other one with a trip."""
    known = broadcast_if_small(zones.where("borough != 'Unknown'").select(F.col("location_id").alias("zone")).distinct())
    seconds = (epoch_seconds(DROPOFF) - epoch_seconds(PICKUP)).alias("seconds")
    timed = trips.select(F.col("pulocationid").alias("from_zone"), F.col("dolocationid").alias("to_zone"), seconds).where("from_zone != to_zone")
    for end in ("from_zone", "to_zone"):
        timed = timed.join(known, F.col(end) == F.col("zone"), "left_semi")
    return timed.groupBy("from_zone", "to_zone").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").cast("bigint").alias("direct_seconds"))


def fastest_zone_routes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """The least travel time between any two zones that a chain of links joins.

    Columns: from_zone, to_zone, direct_seconds (null without a direct link),
    route_seconds, and links, the fewest links of a route that fast.  Zones of an
    unknown borough take no part.

    Each round joins the best routes end to end and keeps the best of every pair, so
    routes of up to twice as many links are known after it; it stops when none
    improves.  Trips are read once, for the links.
    """
    links = reliable_checkpoint(zone_links(trips, zones))
    way = lambda seconds, n: F.struct(seconds.alias("seconds"), n.cast("int").alias("links")).alias("way")
    routes, seen = links.select("from_zone", "to_zone", way(F.col("direct_seconds"), F.lit(1))), None
    while True:
        state = routes.agg(F.count("*"), F.sum("way.seconds"), F.sum("way.links")).first()
        if state == seen:
            break
        seen = state
        onward = routes.select(F.col("from_zone").alias("via"), F.col("to_zone").alias("end"), F.col("way").alias("onward"))
        both = way(F.col("way.seconds") + F.col("onward.seconds"), F.col("way.links") + F.col("onward.links"))
        longer = routes.join(onward, F.col("to_zone") == F.col("via")).where("from_zone != end").select("from_zone", F.col("end").alias("to_zone"), both)
        routes = reliable_checkpoint(routes.unionByName(longer).groupBy("from_zone", "to_zone").agg(F.min("way").alias("way")))
    found = routes.join(links, ["from_zone", "to_zone"], "left")
    return found.select("from_zone", "to_zone", "direct_seconds", F.col("way.seconds").alias("route_seconds"), "way.links")
