"""The live feed: deduplicate re-sent messages, clean and enrich trips, and
append them to a date-partitioned trips table exactly once.

Design:

* **Deduplication** keeps nothing but message ids as state: the stream of ids
  is deduplicated, and each micro-batch receives its messages together with
  the ids never seen before.  Of those it takes the earliest copy
  (``received_at``, then ``feed_offset``).  The stream arrives in
  ``received_at`` order, so a later micro-batch never holds an earlier
  copy and the result does not depend on how the stream is split.  All of it
  runs in the JVM; use the RocksDB state store provider for large feeds.
* **Writes** happen in ``foreachBatch``.  Every table is partitioned by the
  micro-batch id (below the pickup date for the trips table) and written with
  dynamic partition overwrite, so a micro-batch replayed after a failure
  replaces exactly what its first attempt wrote.  Together with the
  checkpointed offsets and state this makes the tables exactly-once across
  restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from meterline.functions.features import metric_columns, time_feature_columns
from meterline.functions.rules import cap_rules, cleaning_rules, first_failure
from meterline.operators.zones import enrich_with_zones
from meterline.schema import (
    DERIVED_SCHEMA,
    FEED_SCHEMA,
    FEED_TRIP_COLUMNS,
    METRIC_COLUMNS,
    TIME_FEATURE_COLUMNS,
    ZONE_NAME_COLUMNS,
)
from meterline.sources.sinks import read_table
from meterline.sources.trips import read_feed_stream

# A message received more than this long after its dropoff is late.
LATE_AFTER = "2 hours"
LATE_AFTER_SECONDS = 2 * 3600
BATCH_COLUMN = "feed_batch"
NEW_ID = "new_id"

# Columns of the ingested trips table, in order.
INGESTED_COLUMNS = (
    ["msg_id", "received_at"] + FEED_TRIP_COLUMNS + TIME_FEATURE_COLUMNS + METRIC_COLUMNS + ZONE_NAME_COLUMNS
)
LATE_COLUMNS = FEED_SCHEMA.fieldNames() + ["lateness_seconds"]


def first_copies(messages: DataFrame) -> DataFrame:
    """One row per ``msg_id``: the copy with the earliest ``received_at``
    (ties: smallest ``feed_offset``).

    The aggregation combines map-side, so a message re-sent very many times
    costs one partial row per task."""
    return _earliest(messages).select("_m.*")


def _earliest(messages: DataFrame, *more: Column, among: Column | None = None) -> DataFrame:
    copy = F.struct(*[c for c in messages.columns if c != NEW_ID])
    order = F.struct("received_at", "feed_offset")
    order = order if among is None else F.when(among, order)
    return messages.groupBy("msg_id").agg(F.min_by(copy, order).alias("_m"), *more)


def with_new_ids(messages: DataFrame) -> DataFrame:
    """A stream's messages and, as rows of their own marked ``new_id``, the ids
    that no earlier micro-batch held.  The ids are all that is kept as state."""
    ids = messages.select("msg_id").dropDuplicates(["msg_id"]).withColumn(NEW_ID, F.lit(True))
    return messages.withColumn(NEW_ID, F.lit(False)).unionByName(ids, allowMissingColumns=True)


def first_copies_in_batch(batch: DataFrame) -> DataFrame:
    """The first copy of each message that is new in a micro-batch of ``with_new_ids``."""
    found = _earliest(batch, F.max(NEW_ID).alias(NEW_ID), among=~F.col(NEW_ID))
    return found.where(NEW_ID).select("_m.*")


def seconds_between(start: str, end: str):
    """Wall-clock seconds from ``start`` to ``end`` (time-zone free), fractions kept."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})") / F.lit(1_000_000.0)


def with_lateness(df: DataFrame) -> DataFrame:
    """Seconds from dropoff to receipt, fractions kept (negative when the
    receiver clock was behind)."""
    return df.withColumn("lateness_seconds", seconds_between("dropoff_ts", "received_at"))


def late_messages(deduped: DataFrame) -> DataFrame:
    """Messages received more than two hours after their dropoff."""
    return with_lateness(deduped).where(F.col("lateness_seconds") > LATE_AFTER_SECONDS).select(*LATE_COLUMNS)


def route_feed_trips(deduped: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deduplicated messages into enriched trips that pass every rule
    and rejected messages with the first rule they break."""
    checked = (
        deduped.withColumns(time_feature_columns())
        .withColumns(metric_columns())
        .withColumn("reason", first_failure(cleaning_rules() + cap_rules()))
    )
    kept = enrich_with_zones(checked.where(F.col("reason").isNull()), zones).select(*INGESTED_COLUMNS)
    rejected = checked.where(F.col("reason").isNotNull()).select(*FEED_SCHEMA.fieldNames(), "reason")
    return kept, rejected


class FeedLocations:
    """Where the feed pipeline keeps its tables and progress."""

    def __init__(self, root: str):
        root = root.rstrip("/")
        self.trips = f"{root}/trips"
        self.quarantine = f"{root}/quarantine"
        self.late = f"{root}/late"
        self.parts = f"{root}/parts"
        self.checkpoint = f"{root}/_checkpoint"


def replace_batch(df: DataFrame, location: str, partition_by: list[str]) -> None:
    """Write a micro-batch's rows to partitions of its own; a replay replaces them."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(location)
    )


def start_feed_ingest(
    spark: SparkSession,
    feed_path: str,
    zones: DataFrame,
    root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    parts: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
    consumers: Sequence[Callable[[DataFrame, int], None]] = (),
    write_trips: Callable[[DataFrame, int], None] | None = None,
):
    """Start the ingestion stream and return its ``StreamingQuery``.

    Each micro-batch writes the accepted trips (partitioned by pickup date),
    the rejected messages with their reason, and the late messages.  ``parts``
    names aggregations of the accepted trips; each micro-batch writes its own
    partial result of each, to be added up by readers (``read_parts``).
    ``consumers`` are called with the accepted trips and the number of each
    micro-batch, which may come again after a failure.  ``write_trips`` takes the
    accepted trips in the same way instead of the table that ``root`` has for them.
    """
    where = FeedLocations(root)
    messages = with_new_ids(read_feed_stream(spark, feed_path, max_files_per_trigger))

    def write_batch(received: DataFrame, batch_id: int) -> None:
        batch = first_copies_in_batch(received).persist()
        try:
            tag = F.lit(batch_id).cast("bigint")
            kept, rejected = route_feed_trips(batch, zones)
            if write_trips:
                write_trips(kept, batch_id)
            else:
                replace_batch(kept.withColumn(BATCH_COLUMN, tag), where.trips, ["pickup_date", BATCH_COLUMN])
            replace_batch(rejected.withColumn(BATCH_COLUMN, tag), where.quarantine, [BATCH_COLUMN])
            replace_batch(late_messages(batch).withColumn(BATCH_COLUMN, tag), where.late, [BATCH_COLUMN])
            for name, aggregate in (parts or {}).items():
                replace_batch(aggregate(kept).withColumn(BATCH_COLUMN, tag), f"{where.parts}/{name}", [BATCH_COLUMN])
            for consume in consumers:
                consume(kept, batch_id)
        finally:
            batch.unpersist()

    writer = (
        messages.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", where.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# Declared schema of the ingested trips table, partition columns included.
INGESTED_TABLE_SCHEMA = StructType(
    [FEED_SCHEMA[c] for c in ["msg_id", "received_at"] + FEED_TRIP_COLUMNS]
    + list(DERIVED_SCHEMA.fields)
    + [StructField(BATCH_COLUMN, FEED_SCHEMA["msg_id"].dataType)]
)


def start_feed_dedup(
    spark: SparkSession,
    feed_path: str,
    location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Stream deduplicated messages into a table at ``location`` (one batch
    partition per micro-batch, replaced when a batch is replayed)."""
    messages = with_new_ids(read_feed_stream(spark, feed_path, max_files_per_trigger))

    def write_batch(received: DataFrame, batch_id: int) -> None:
        tag = F.lit(batch_id).cast("bigint")
        replace_batch(first_copies_in_batch(received).withColumn(BATCH_COLUMN, tag), f"{location}/messages", [BATCH_COLUMN])

    writer = (
        messages.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{location}/_checkpoint")
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_batches(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """A table written batch by batch; its schema is declared, as it may have no rows yet."""
    return spark.read.schema(schema).parquet(location).select(*schema.fieldNames())


def read_deduped(spark: SparkSession, location: str) -> DataFrame:
    return read_batches(spark, f"{location}/messages", FEED_SCHEMA)


def read_ingested_trips(spark: SparkSession, root: str) -> DataFrame:
    """The ingested trips table, without the batch partition column."""
    return read_table(spark, FeedLocations(root).trips, INGESTED_TABLE_SCHEMA, columns=INGESTED_COLUMNS)


def read_late_messages(spark: SparkSession, root: str) -> DataFrame:
    schema = StructType([*FEED_SCHEMA.fields, StructField("lateness_seconds", DoubleType())])
    return read_batches(spark, FeedLocations(root).late, schema)


def read_parts(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """The partial results that the micro-batches wrote for one aggregation."""
    return read_batches(spark, f"{FeedLocations(root).parts}/{name}", StructType.fromDDL(schema))


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    schema = StructType([*FEED_SCHEMA.fields, StructField("reason", StringType())])
    return read_batches(spark, FeedLocations(root).quarantine, schema)
