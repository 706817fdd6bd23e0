"""How many vehicles are busy at the same time, and how many each zone needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from meterlake.config import DROPOFF, PICKUP
from meterlake.functions.joins import broadcast_if_small
from meterlake.session import reliable_checkpoint


def changes_by_moment(trips: DataFrame) -> DataFrame:
    """By how many trips the number under way changes at each moment.

    A trip is under way from its pickup up to, but not at, its dropoff.  Every
    midnight that a trip runs through is a moment too, perhaps without a change.
    """
    first_midnight = F.date_trunc("day", PICKUP).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
    last_midnight = F.date_trunc("day", DROPOFF).cast("timestamp_ntz")
    midnights = F.when(first_midnight <= last_midnight, F.sequence(first_midnight, last_midnight, F.expr("INTERVAL 1 DAY")))
    event = lambda moment, change: F.struct(moment.alias("moment"), F.lit(change).alias("change"))
    crossed = F.transform(F.coalesce(midnights, F.array().cast("array<timestamp_ntz>")), lambda m: event(m, 0))
    events = F.concat(F.array(event(F.col(PICKUP), 1), event(F.col(DROPOFF), -1)), crossed)
    return trips.where(F.col(PICKUP) < F.col(DROPOFF)).select(F.inline(events)).groupBy("moment").agg(F.sum("change").alias("change"))


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """Per date: the most trips under way at one moment (``peak_trips``), and the first such moment.

    Trips past midnight count on both dates; dates without any trip under way have
    no row.  Repeated rows count each time; trips without both times, or that do not
    end after they start, are ignored.

    Events are added up by moment first.  Hours are then swept side by side, each
    starting from the number of trips under way at its beginning, so that neither a
    busy date nor the whole period is one task.
    """
    hour = F.date_trunc("hour", "moment").cast("timestamp_ntz")
    changes = reliable_checkpoint(changes_by_moment(trips).withColumn("hour", hour))
    # One row for each hour of the calendar that has an event.
    before = W.orderBy("hour").rowsBetween(W.unboundedPreceding, -1)
    carried = changes.groupBy("hour").agg(F.sum("change").alias("change")).select("hour", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    within = F.sum("change").over(W.partitionBy("hour").orderBy("moment").rowsBetween(W.unboundedPreceding, 0))
    swept = changes.withColumn("change", within).join(broadcast_if_small(carried), "hour")
    busy = swept.select("moment", (F.col("carried") + F.col("change")).alias("under_way")).where("under_way > 0")
    return busy.groupBy(F.to_date("moment").alias("trip_date")).agg(
        F.max("under_way").alias("peak_trips"), F.min_by("moment", F.struct(-F.col("under_way"), "moment")).alias("peak_at")
    )


def vehicles_needed_by_zone(trips: DataFrame) -> DataFrame:
    """Per date and zone: ``pickups``, ``dropoffs`` and ``vehicles_needed``.

    That is the least number of free vehicles at midnight with which every pickup of
    the date finds one, if a pickup takes a vehicle from its zone, a dropoff leaves one
    there, and none moves empty.  A vehicle freed at the moment of a pickup can serve it.
    Repeated rows count each time; ends without a zone or a time are left out.

    Events are added up by moment, then by hour, and only the hours of a date are
    carried into each other, so a busy zone's date is never one task's work.  Rows are
    sent to their hour, and to their date, before that column is added, so it is not sent.
    """
    event = lambda zone, moment, pickups, dropoffs: F.struct(
        F.col(zone).alias("zone_id"), F.col(moment).alias("moment"), F.lit(pickups).alias("pickups"), F.lit(dropoffs).alias("dropoffs")
    )
    ends = trips.select(F.inline(F.array(event("pulocationid", PICKUP, 1, 0), event("dolocationid", DROPOFF, 0, 1))))
    totals = (F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    moments = ends.where("zone_id is not null and moment is not null").groupBy("zone_id", "moment").agg(*totals)

    missing = F.sum(F.col("pickups") - F.col("dropoffs"))
    hour = F.date_trunc("hour", "moment").cast("timestamp_ntz")
    so_far = W.partitionBy("zone_id", "hour").orderBy("moment").rowsBetween(W.unboundedPreceding, 0)
    swept = moments.repartition("zone_id", hour).withColumn("hour", hour).withColumn("missing", missing.over(so_far))
    hours = swept.groupBy("zone_id", "hour").agg(*totals, F.max("missing").alias("missing"))
    dated = hours.repartition(F.to_date("hour"), "zone_id").withColumn("trip_date", F.to_date("hour"))
    earlier = W.partitionBy("trip_date", "zone_id").orderBy("hour").rowsBetween(W.unboundedPreceding, -1)
    carried = dated.withColumn("missing", F.col("missing") + F.coalesce(missing.over(earlier), F.lit(0)))
    return carried.groupBy("trip_date", "zone_id").agg(*totals, F.greatest(F.max("missing"), F.lit(0)).alias("vehicles_needed"))
