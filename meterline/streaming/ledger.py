"""A ledger of each vendor's daily takings from the live feed.

A day closes two hours after it ends.  Trips received by then make up its
closing entry; later ones post as adjustments on the date they arrive.  Every
entry is written once, when the feed has passed the last moment at which a
message could belong to it, and never changes afterwards.

The feed's clock is the latest arrival so far.  Each micro-batch stores partial
sums of its trips under the date on which their entries become final, then posts
the entries that its clock has passed.  It reads only the partial sums of those
dates, so its work does not grow with the age of the ledger.  All it writes lies
in partitions of its own, which a replay replaces with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.session import names_in
from meterline.streaming.feed import BATCH_COLUMN, replace_batch

# How long after its end a day stays open.
CLOSES_AFTER = "2 hours"
KEYS = ["vendor_id", "pickup_date", "posted_on"]
SUMS = ["trip_count", "fare_total", "tip_total", "revenue"]
ENTRIES = "vendor_id long, pickup_date date, posted_on date, trip_count long, fare_total double, tip_total double, revenue double"
# ``last_moment`` is the latest arrival that can belong to the entry, ``final_on`` its date.
PARTS = f"{ENTRIES}, last_moment timestamp_ntz, final_on date, {BATCH_COLUMN} long"
CLOCK = f"clock timestamp_ntz, {BATCH_COLUMN} long"
# Stands for the batch that closes the ledger at the end of the feed.
END_OF_FEED = (1 << 63) - 1


def _midnight_after(date: str) -> Column:
    return F.date_add(date, 1).cast("timestamp_ntz")


def entry_parts(trips: DataFrame) -> DataFrame:
    """Counts and sums of ingested trips by the entry they belong to."""
    closes = _midnight_after("pickup_date") + F.expr(f"INTERVAL {CLOSES_AFTER}")
    on_time = F.col("received_at") <= closes
    dated = trips.withColumn("posted_on", F.when(on_time, F.col("pickup_date")).otherwise(F.to_date("received_at")))
    last_moment = F.when(on_time, closes).otherwise(_midnight_after("posted_on") - F.expr("INTERVAL 1 MICROSECOND"))
    return (
        dated.withColumn("last_moment", last_moment)
        .groupBy(*KEYS, "last_moment")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("fare_amount").alias("fare_total"),
            F.sum(F.coalesce("tip_amount", F.lit(0.0))).alias("tip_total"),
            F.sum("total_amount_with_tip").alias("revenue"),
        )
        .withColumn("final_on", F.to_date("last_moment"))
    )


def entries(parts: DataFrame) -> DataFrame:
    """Whole entries from any number of partial sums."""
    return parts.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])


class Ledger:
    """The ledger stored at ``root``, kept up by ``post`` for each micro-batch of ingested trips."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        root = root.rstrip("/")
        self.parts, self.clock, self.posted = f"{root}/parts", f"{root}/clock", f"{root}/entries"

    def post(self, trips: DataFrame, batch_id: int) -> None:
        """Take in the trips of a micro-batch and post the entries that became final.

        The first batch is number 0; batches come in order, and trips in order of arrival."""
        before = self._clock_at(batch_id - 1) if batch_id else None
        latest = trips.agg(F.max("received_at")).first()[0]
        now = max(filter(None, (before, latest)), default=None)
        tag = F.lit(batch_id).cast("long")
        replace_batch(entry_parts(trips).withColumn(BATCH_COLUMN, tag), self.parts, ["final_on", BATCH_COLUMN])
        replace_batch(self.spark.createDataFrame([(now, batch_id)], CLOCK), self.clock, [BATCH_COLUMN])
        if now is not None:
            self._post_final(batch_id, before, now, batch_id)

    def close(self) -> None:
        """Post every entry that is still open.  Only for a feed that has ended."""
        last = max(int(number) for number in self._values(self.clock))
        self._post_final(last, self._clock_at(last), None, END_OF_FEED)

    def read(self) -> DataFrame:
        """All entries posted so far."""
        if not names_in(self.spark, self.posted):
            return self.spark.createDataFrame([], ENTRIES)
        return self.spark.read.schema(ENTRIES).parquet(self.posted).select(*KEYS, *SUMS)

    def _clock_at(self, batch_id: int) -> dt.datetime | None:
        """The latest arrival up to and including a micro-batch."""
        return self.spark.read.schema("clock timestamp_ntz").parquet(f"{self.clock}/{BATCH_COLUMN}={batch_id}").first().clock

    def _values(self, location: str) -> list[str]:
        """The values by which a table is partitioned first."""
        return [name.partition("=")[2] for name in names_in(self.spark, location) if "=" in name]

    def _post_final(self, batch_id: int, before: dt.datetime | None, now: dt.datetime | None, posted_by: int) -> None:
        """Post the entries whose last moment the clock passed between two times (None: begin or end of all times)."""
        first, last = (moment and moment.date().isoformat() for moment in (before, now))
        dates = [d for d in self._values(self.parts) if (not first or d >= first) and (not last or d <= last)]
        if not dates:
            return
        folders = [f"{self.parts}/final_on={d}" for d in dates]
        parts = self.spark.read.schema(PARTS).option("basePath", self.parts).parquet(*folders).where(F.col(BATCH_COLUMN) <= batch_id)
        if before is not None:
            parts = parts.where(F.col("last_moment") >= _wall_clock(before))
        if now is not None:
            parts = parts.where(F.col("last_moment") < _wall_clock(now))
        # Few rows: one for each vendor, date and day of posting.
        final = entries(parts).coalesce(1).withColumn(BATCH_COLUMN, F.lit(posted_by).cast("long"))
        replace_batch(final, self.posted, [BATCH_COLUMN])


def _wall_clock(moment: dt.datetime) -> Column:
    """A literal that does not pass through the session's time zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
