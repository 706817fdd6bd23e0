"""Trips that were sent again, matched with the trips already in the lake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.config import DROPOFF, PICKUP
from meterlake.functions.joins import broadcast_if_small

# Clocks of two records of one trip differ by at most so many seconds; must divide a day.
CLOCK_DRIFT = 120


def time_slot(ts: Column) -> Column:
    """Number of the slot of CLOCK_DRIFT seconds that a wall-clock time lies in."""
    second_of_day = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return F.unix_date(F.to_date(ts)) * (86400 // CLOCK_DRIFT) + F.floor(second_of_day / CLOCK_DRIFT)


def near_repeat_trips(resends: DataFrame, trips: DataFrame) -> DataFrame:
    """Per resend: how many ``trips`` it repeats, and the pickup of the nearest one.

    A trip matches when vendor and both zones are equal and its pickup and its dropoff
    each differ by at most CLOCK_DRIFT seconds; nulls never match.  Repeated trips count
    each time.  ``nearest_pickup`` is the earlier one of two equally near pickups, and
    null without a match.

    Matching pickups lie in the same or a neighbouring slot, so each resend is looked up
    in three slots by an ordinary join on equal keys, and no zone's trips meet in full.
    """
    slot = time_slot(F.col(PICKUP))
    keys = ("vendorid", "pulocationid", "dolocationid")
    sent = resends.select(
        "resend_id", *(F.col(k).alias(f"sent_{k}") for k in keys), F.col(PICKUP).alias("sent_pickup"), F.col(DROPOFF).alias("sent_dropoff"),
        F.explode(F.array(slot - 1, slot, slot + 1)).alias("sent_slot"),
    )
    known = trips.select(*keys, PICKUP, DROPOFF, slot.alias("slot"))
    apart = F.abs(F.col(PICKUP) - F.col("sent_pickup"))
    drift = F.expr(f"INTERVAL '{CLOCK_DRIFT}' SECOND")
    same = (F.col("slot") == F.col("sent_slot")) & (apart <= drift) & (F.abs(F.col(DROPOFF) - F.col("sent_dropoff")) <= drift)
    for k in keys:
        same &= F.col(k) == F.col(f"sent_{k}")
    found = known.join(broadcast_if_small(sent), same).groupBy("resend_id").agg(
        F.count(F.lit(1)).alias("matches"), F.min_by(PICKUP, F.struct(apart, PICKUP)).alias("nearest_pickup")
    )
    return resends.select("resend_id").join(found, "resend_id", "left").select(
        "resend_id", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"), "nearest_pickup"
    )
