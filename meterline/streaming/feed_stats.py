"""Statistics of the live feed, as streaming aggregations.

Lateness is decided per row (a trip counts in a window unless it was received
more than two hours after that window ended), so results do not depend on
how the stream is cut into micro-batches.

Counts and sums of ingested trips (hourly statistics, zone demand) are written
by the ingesting micro-batch itself, as partial results in its own batch
partition, and added up on reading.  A replayed micro-batch replaces its
partial results, so no trip counts twice, and no state is kept.

Percentiles can't be added up, but quantile sketches can be merged: every
micro-batch writes one for each hour it touched, and readers merge them.
Vendor sessions are joined on reading as well, from short slices of time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.streaming.feed import BATCH_COLUMN, LATE_AFTER, read_batches, replace_batch, seconds_between

# Size of the delay sketches.  Ranks are off by about 0.1% of the messages, and exact while an hour has fewer.
SKETCH_SIZE = 4_096
DELAY_PERCENTILES = ((0.50, "p50_delay"), (0.95, "p95_delay"), (0.99, "p99_delay"))
# Silence that ends a vendor's feed session.
SESSION_GAP_SECONDS = 10 * 60
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _on_time(window_end: str):
    """True when the row was received at most two hours after ``window_end``."""
    return F.col("received_at") <= F.col(window_end) + F.expr(f"INTERVAL {LATE_AFTER}")


HOURLY_PARTS = (
    "window_start timestamp_ntz, window_end timestamp_ntz, trip_count long, fare double, "
    "tip_pct double, tip_pct_count long, speed double"
)
DEMAND_PARTS = "window_start timestamp_ntz, window_end timestamp_ntz, pickup_location_id long, trip_count long"


def hourly_parts(trips: DataFrame) -> DataFrame:
    """Counts and sums per pickup hour of trips received within two hours after their hour ended."""
    hourly = trips.withColumn("w", F.window("pickup_ts", "1 hour")).select(
        "*", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")
    )
    return (
        hourly.where(_on_time("window_end"))
        .groupBy("window_start", "window_end")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("fare_amount").alias("fare"),
            F.sum("tip_percentage").alias("tip_pct"),
            F.count("tip_percentage").alias("tip_pct_count"),
            F.sum("speed_mph").alias("speed"),
        )
    )


def hourly_totals(parts: DataFrame) -> DataFrame:
    """Per pickup hour: trips, fare total and means, from any number of partial results."""
    sums = parts.groupBy("window_start", "window_end").agg(
        *[F.sum(c).alias(c) for c in ("trip_count", "fare", "tip_pct", "tip_pct_count", "speed")]
    )
    return sums.select(
        "window_start", "window_end", "trip_count",
        F.col("fare").alias("total_fare"),
        (F.col("fare") / F.col("trip_count")).alias("avg_fare"),
        F.try_divide("tip_pct", "tip_pct_count").alias("avg_tip_pct"),
        (F.col("speed") / F.col("trip_count")).alias("avg_speed_mph"),
    )


def demand_parts(trips: DataFrame) -> DataFrame:
    """Pickups per zone in one-hour windows starting every 15 minutes; a trip
    is not counted in a window it reached more than two hours after its end."""
    windows = trips.select(
        F.window("pickup_ts", "1 hour", "15 minutes").alias("w"), "received_at", "pickup_location_id"
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "received_at", "pickup_location_id",
    )
    return (
        windows.where(_on_time("window_end"))
        .groupBy("window_start", "window_end", "pickup_location_id")
        .agg(F.count("*").alias("trip_count"))
    )


def demand_totals(parts: DataFrame) -> DataFrame:
    """Pickups per window and zone, from any number of partial results."""
    return parts.groupBy("window_start", "window_end", "pickup_location_id").agg(F.sum("trip_count").alias("trip_count"))


LATENCY_PARTS = "arrival_hour timestamp_ntz, message_count long, delays binary"


def latency_parts(messages: DataFrame) -> DataFrame:
    """Per arrival hour: messages (re-sends included) and a sketch of their
    delays from dropoff to receipt, in seconds."""
    return (
        messages.withColumn("delay_seconds", seconds_between("dropoff_ts", "received_at"))
        .groupBy(F.window("received_at", "1 hour").start.alias("arrival_hour"))
        .agg(F.count("*").alias("message_count"), F.kll_sketch_agg_double("delay_seconds", SKETCH_SIZE).alias("delays"))
    )


def latency_totals(parts: DataFrame) -> DataFrame:
    """Messages and delay percentiles per arrival hour, from any number of partial results."""
    merged = parts.groupBy("arrival_hour").agg(
        F.sum("message_count").alias("message_count"), F.kll_merge_agg_double("delays", SKETCH_SIZE).alias("delays")
    )
    quantiles = [F.kll_sketch_get_quantile_double("delays", F.lit(q)).alias(name) for q, name in DELAY_PERCENTILES]
    return merged.select("arrival_hour", "message_count", *quantiles)


SESSION_PARTS = "vendor_id long, slice long, first_at timestamp_ntz, last_at timestamp_ntz, message_count long"


def session_parts(messages: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per vendor and slice of arrival time: the first and last message and their number.

    A slice is as long as the silence that ends a session, so its messages
    always belong together and need no sorting."""
    at = F.expr(f"timestampdiff(MICROSECOND, {_EPOCH_NTZ}, received_at)")
    return messages.groupBy("vendor_id", (at - F.pmod(at, F.lit(gap_seconds * 1_000_000))).alias("slice")).agg(
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"), F.count("*").alias("message_count")
    )


def session_totals(parts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each vendor's messages, from any number of partial results.

    A silence of ``gap_seconds`` or more starts a new session; a session ends
    that long after its last message.  The latest session of a vendor is
    included as it stands and may still grow.  A vendor has at most one row
    per slice to sort, however many messages it sends."""
    gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")
    slices = parts.groupBy("vendor_id", "slice").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("message_count").alias("message_count")
    )
    order = Window.partitionBy("vendor_id").orderBy("slice")
    starts = F.coalesce(F.col("first_at") >= F.lag("last_at").over(order) + gap, F.lit(True))
    return (
        slices.withColumn("starts", starts.cast("int"))
        .withColumn("session", F.sum("starts").over(order))
        .groupBy("vendor_id", "session")
        .agg(
            F.min("first_at").alias("session_start"),
            (F.max("last_at") + gap).alias("session_end"),
            F.sum("message_count").alias("message_count"),
        )
        .drop("session")
    )


def start_parts(
    stream: DataFrame, aggregate: Callable[[DataFrame], DataFrame], location: str, available_now: bool = True
):
    """Stream rows into partial results: each micro-batch writes its own
    ``aggregate`` to a batch partition, which a replay replaces.  No state is kept."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        replace_batch(aggregate(batch).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")), f"{location}/parts", [BATCH_COLUMN])

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{location}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_started_parts(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """The partial results written so far by ``start_parts``."""
    return read_batches(spark, f"{location}/parts", StructType.fromDDL(schema))
