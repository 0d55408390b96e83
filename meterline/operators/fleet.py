"""How the fleet is used: trips under way at once, and trips that could share a cab.

Both count exact copies of a record once and first add up trips of the same
moment, so that a busy day or zone costs one row per moment, not per trip.
Windows then run over one hour at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.schema import TRIP_COLUMNS

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US
# Trips that start at most this long apart can share a cab.
SHARING_US = 5 * 60 * 1_000_000
# Passengers that fit into one cab.
SEATS = 6


def trips_under_way_by_day(trips: DataFrame) -> DataFrame:
    """Per date: the most trips under way at one moment, the first such
    moment, and the average number over the 24 hours.

    A trip is under way from its pickup up to, not including, its dropoff and
    belongs to every date it touches.
    """
    once = trips.select(*TRIP_COLUMNS).distinct().select("pickup_ts", "dropoff_ts")
    last_day = F.to_date(F.col("dropoff_ts") - F.expr("INTERVAL '0.000001' SECOND"))
    by_day = once.withColumn("service_date", F.explode(F.sequence(F.to_date("pickup_ts"), last_day)))

    def since_midnight(ts: str):
        us = F.expr(f"timestampdiff(MICROSECOND, CAST(service_date AS TIMESTAMP_NTZ), {ts})")
        return F.least(F.greatest(us, F.lit(0)), F.lit(DAY_US))

    step = F.explode(
        F.array(
            F.struct(since_midnight("pickup_ts").alias("at"), F.lit(1).alias("change")),
            F.struct(since_midnight("dropoff_ts").alias("at"), F.lit(-1).alias("change")),
        )
    )
    changes = (
        by_day.select("service_date", step.alias("s"))
        .groupBy("service_date", "s.at")
        .agg(F.sum("s.change").alias("change"))
        .withColumn("hour", F.floor(F.col("at") / HOUR_US))
    )
    earlier = Window.partitionBy("service_date").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        changes.groupBy("service_date", "hour")
        .agg(F.sum("change").alias("change"))
        .select("service_date", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("service_date", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    levels = changes.withColumn("level", F.sum("change").over(within)).join(hours, ["service_date", "hour"])
    level = F.col("level") + F.col("before")
    # Every trip adds its end and takes off its start, which leaves its duration.
    time_under_way = F.sum(-F.col("change").cast("decimal(18,0)") * F.col("at").cast("decimal(18,0)"))
    return levels.groupBy("service_date").agg(
        F.max(level).alias("peak_trips"),
        F.min_by("at", F.struct(-level, "at")).alias("_at"),
        (time_under_way.cast("double") / DAY_US).alias("avg_trips"),
    ).select(
        "service_date",
        "peak_trips",
        F.timestamp_add("MICROSECOND", F.col("_at"), F.col("service_date").cast("timestamp_ntz")).alias("peak_at"),
        "avg_trips",
    )


def shareable_trips_by_hour(enriched: DataFrame) -> DataFrame:
    """Per pickup borough and hour: trips, and those that could have shared a cab.

    Two trips could share if they leave the same zone for the same borough at
    most five minutes apart and their passengers fit into one cab.  Trips from
    or to an unknown borough share with none.

    No pairs are formed: for every number of free seats, each trip looks at
    the nearest earlier and the nearest later trip that would fit.
    """
    known = (F.col("pickup_borough") != "Unknown") & (F.col("dropoff_borough") != "Unknown")
    moments = (
        enriched.select(*TRIP_COLUMNS, "pickup_hour", "pickup_borough", "dropoff_borough")
        .distinct()
        .withColumn("at", F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', pickup_ts)"))
        .groupBy("pickup_location_id", "pickup_borough", "dropoff_borough", "pickup_hour", "at", "passenger_count")
        .agg(F.count("*").alias("trips"))
        .withColumn("known", F.coalesce(known, F.lit(False)))
    )
    # Trips near the edge of an hour are also seen by the hour beside it.
    hour = F.floor(F.col("at") / HOUR_US)
    near = F.array_distinct(F.array(hour, *[F.floor((F.col("at") + d) / HOUR_US) for d in (-SHARING_US, SHARING_US)]))
    seen = moments.withColumn("slice", F.explode(near))

    sliced = Window.partitionBy("pickup_location_id", "dropoff_borough", "slice")
    before = sliced.orderBy("at", "passenger_count").rowsBetween(Window.unboundedPreceding, -1)
    after = sliced.orderBy(F.desc("at"), F.desc("passenger_count")).rowsBetween(Window.unboundedPreceding, -1)
    partner = (F.col("trips") > 1) & (2 * F.col("passenger_count") <= SEATS)
    for passengers in range(1, SEATS):
        fitting = F.when(F.col("known") & (F.col("passenger_count") <= SEATS - passengers), F.col("at"))
        close = (F.col("at") - F.max(fitting).over(before) <= SHARING_US) | (
            F.min(fitting).over(after) - F.col("at") <= SHARING_US
        )
        partner = partner | ((F.col("passenger_count") == passengers) & F.coalesce(close, F.lit(False)))
    return (
        seen.withColumn("shareable", F.col("known") & partner)
        .where(F.col("slice") == hour)
        .groupBy("pickup_borough", "pickup_hour")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum(F.when(F.col("shareable"), F.col("trips")).otherwise(0)).alias("shareable_trips"),
        )
        .withColumn("shareable_share", F.col("shareable_trips") / F.col("trip_count"))
    )
