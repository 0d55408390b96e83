"""Maintained tables: a month-by-month load of enriched trips and a daily
summary that absorbs newly received feed trips.

Both replace only the partitions they touch (dynamic partition overwrite),
and both can be repeated, or restarted after a stop, without changing the
result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from meterline.operators.reports import (
    ROLLING_DAYS,
    daily_parts,
    merge_parts,
    totals_of_parts,
    with_rolling_averages,
)
from meterline.schema import ENRICHED_SCHEMA
from meterline.session import bounded_broadcast, cut_lineage
from meterline.sources.sinks import read_table, replace_partitions

LOAD_LOG = "_load_log"
SUMMARY_COLUMNS = [
    "pickup_date",
    "is_weekend",
    "trip_count",
    "total_revenue",
    "avg_fare",
    "avg_distance",
    "avg_duration",
    "avg_tip_pct",
    "unique_pickup_zones",
    "rolling_7d_avg_revenue",
    "rolling_7d_avg_trips",
]


# --- Month-by-month load ----------------------------------------------------

def month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, end


def completed_months(spark: SparkSession, location: str) -> set[str]:
    """Months recorded as loaded at ``location`` ("YYYY-MM")."""
    try:
        log = spark.read.parquet(f"{location}/{LOAD_LOG}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    return {r.month for r in log.select("month").distinct().collect()}


def load_month(enriched: DataFrame, location: str, year: int, month: int) -> None:
    """Replace the date partitions of one pickup month with its trips, then
    record the month as loaded.  Filtering on the raw pickup time lets the
    scan skip row groups of other months."""
    # Dates, not Python times: those would pass through the session's time zone.
    start, end = (F.lit(bound.date()).cast("timestamp_ntz") for bound in month_bounds(year, month))
    rows = enriched.where((F.col("pickup_ts") >= start) & (F.col("pickup_ts") < end))
    replace_partitions(rows, location, ["pickup_date"])
    spark = enriched.sparkSession
    key = f"{year:04d}-{month:02d}"
    (
        spark.createDataFrame([(key, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
                              "month string, loaded_at timestamp_ntz")
        .write.mode("overwrite")
        .parquet(f"{location}/{LOAD_LOG}/month={key}")
    )


def load_months(
    enriched: DataFrame, location: str, months: Iterable[tuple[int, int]], force: bool = False
) -> list[str]:
    """Load each (year, month) not yet recorded at ``location`` (all of them
    with ``force``).  A month stopped midway is not recorded, so the next run
    loads it again and replaces whatever partial partitions it left."""
    done = set() if force else completed_months(enriched.sparkSession, location)
    loaded = []
    for year, month in months:
        key = f"{year:04d}-{month:02d}"
        if key in done:
            continue
        load_month(enriched, location, year, month)
        loaded.append(key)
    return loaded


def read_loaded_trips(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, ENRICHED_SCHEMA)


# --- Daily summary merge -------------------------------------------------------

class SummaryLocations:
    def __init__(self, root: str):
        root = root.rstrip("/")
        self.summary = f"{root}/daily_summary"
        self.base_parts = f"{root}/daily_parts"
        self.feed_trips = f"{root}/merged_feed_trips"


_DAILY_INPUT = [
    "pickup_date",
    "is_weekend",
    "pickup_location_id",
    "fare_amount",
    "trip_distance",
    "trip_duration_min",
    "tip_percentage",
]


def build_daily_summary(trips: DataFrame, root: str, rolling_days: int = ROLLING_DAYS) -> None:
    """Write the daily summary of ``trips``, one partition per pickup date, and
    beside it their counts and sums per date and zone, which later merges add to."""
    where = SummaryLocations(root)
    parts = daily_parts(trips)
    replace_table(parts, where.base_parts)
    stored = trips.sparkSession.read.schema(parts.schema).parquet(where.base_parts)
    replace_table(with_rolling_averages(totals_of_parts(stored), rolling_days).select(*SUMMARY_COLUMNS), where.summary)


def replace_table(daily: DataFrame, location: str) -> None:
    """Write a small table with one folder per date; dates lie together in few files each."""
    daily.repartition("pickup_date").write.mode("overwrite").partitionBy("pickup_date").parquet(location)


def read_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(SummaryLocations(root).summary).select(*SUMMARY_COLUMNS).orderBy("pickup_date")


def _read_or_empty(spark: SparkSession, location: str, like: DataFrame) -> DataFrame:
    try:
        return spark.read.schema(like.schema).parquet(location).select(*like.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], like.schema)


def merge_feed_trips(
    feed_trips: DataFrame,
    root: str,
    rolling_days: int = ROLLING_DAYS,
) -> list[dt.date]:
    """Merge enriched feed trips (with ``msg_id``) into the daily summary.

    Messages merged before are ignored, so merging the same feed again
    changes nothing.  Dates that gain trips are recomputed from the stored
    counts and sums of the base trips and every merged feed trip of that date, so
    the base trips are not read again; rolling averages are
    recomputed for the dates whose trailing frame contains such a date; all
    other rows keep their stored values.  The summary is written before the
    merged-message store, so a stop between the two is repaired by the next
    merge.  Returns the dates whose rows were rewritten.
    """
    spark = feed_trips.sparkSession
    where = SummaryLocations(root)
    feed_rows = feed_trips.select("msg_id", *_DAILY_INPUT)
    stored = _read_or_empty(spark, where.feed_trips, feed_rows)
    new = feed_rows.join(stored.select("msg_id"), "msg_id", "left_anti")
    new = cut_lineage(new)
    dates = new.select("pickup_date").distinct()
    if dates.isEmpty():
        return []
    dates = bounded_broadcast(cut_lineage(dates))

    touched_feed = daily_parts(stored.join(dates, "pickup_date", "left_semi").unionByName(new))
    base = spark.read.schema(touched_feed.schema).parquet(where.base_parts).join(dates, "pickup_date", "left_semi")
    recomputed = totals_of_parts(merge_parts(base, touched_feed))

    # Rolling frames that contain a touched date.
    current = spark.read.parquet(where.summary).select(*SUMMARY_COLUMNS)
    untouched = current.join(dates, "pickup_date", "left_anti")
    daily = untouched.drop("rolling_7d_avg_revenue", "rolling_7d_avg_trips").unionByName(recomputed)
    rolled = with_rolling_averages(daily, rolling_days)
    # A date's frame changed when a touched date lies within its trailing window.
    reach = dates.select(
        F.explode(
            F.sequence("pickup_date", F.date_add("pickup_date", rolling_days - 1))
        ).alias("pickup_date")
    ).distinct()
    changed = rolled.join(bounded_broadcast(reach), "pickup_date", "left_semi").select(*SUMMARY_COLUMNS)
    changed = cut_lineage(changed)
    replace_partitions(changed, where.summary, ["pickup_date"])
    # Then remember the merged messages (per date, replacing those partitions).
    merged = cut_lineage(stored.join(dates, "pickup_date", "left_semi").unionByName(new))
    replace_partitions(merged, where.feed_trips, ["pickup_date"])
    return sorted(r.pickup_date for r in changed.select("pickup_date").collect())
