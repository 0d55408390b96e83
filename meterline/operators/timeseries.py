"""Daily and weekly series with calendar windows.

Trips are aggregated to one row per day (or week) and key first; windows then
run over those rows, partitioned by the key where there is one.  A hot zone
therefore contributes one row per day to its window partition, not its trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.features import week_start

# Period the trip files cover, inclusive.
PERIOD_START = "2023-01-01"
PERIOD_END = "2023-06-30"


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def daily_revenue_gap_filled(
    df: DataFrame,
    period_start: str | dt.date = PERIOD_START,
    period_end: str | dt.date = PERIOD_END,
    window_days: int = 7,
) -> DataFrame:
    """A complete daily series over the period: trips and fare revenue per
    date, zero on dates without trips, and the mean revenue over the date and
    the ``window_days - 1`` dates before it that lie in the period."""
    start, end = _as_date(period_start), _as_date(period_end)
    spark = df.sparkSession
    calendar = spark.createDataFrame([(start, end)], "s date, e date").select(
        F.explode(F.sequence("s", "e")).alias("pickup_date")
    )
    daily = (
        df.where(F.col("pickup_date").between(F.lit(start), F.lit(end)))
        .groupBy("pickup_date")
        .agg(F.count("*").alias("_n"), F.sum("fare_amount").alias("_rev"))
    )
    filled = calendar.join(daily, "pickup_date", "left").select(
        "pickup_date",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("trip_count"),
        F.coalesce("_rev", F.lit(0.0)).alias("revenue"),
    )
    frame = Window.orderBy("pickup_date").rowsBetween(-(window_days - 1), 0)
    return filled.withColumn("avg_7d_revenue", F.avg("revenue").over(frame)).orderBy("pickup_date")


def zone_rolling_28d_revenue(df: DataFrame, window_days: int = 28) -> DataFrame:
    """Per pickup zone and date: the day's fare revenue and the zone's revenue
    and trips over the trailing ``window_days`` calendar days."""
    daily = df.groupBy("pickup_location_id", "pickup_date").agg(
        F.sum("fare_amount").alias("day_revenue"), F.count("*").alias("_day_trips")
    )
    frame = (
        Window.partitionBy("pickup_location_id")
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-(window_days - 1), 0)
    )
    return daily.select(
        "pickup_location_id",
        "pickup_date",
        "day_revenue",
        F.sum("day_revenue").over(frame).alias("revenue_28d"),
        F.sum("_day_trips").over(frame).alias("trip_count_28d"),
    )


def week_over_week_borough(df: DataFrame) -> DataFrame:
    """Weekly trips and fare revenue per pickup borough (weeks start on
    Monday), with the previous calendar week's revenue and the change in %."""
    weekly = (
        df.withColumn("week_start", week_start(F.col("pickup_date")))
        .groupBy("pickup_borough", "week_start")
        .agg(F.count("*").alias("trip_count"), F.sum("fare_amount").alias("revenue"))
    )
    order = Window.partitionBy("pickup_borough").orderBy("week_start")
    prev_week = F.lag("week_start").over(order)
    prev_rev = F.lag("revenue").over(order)
    out = weekly.withColumn(
        "prev_week_revenue",
        F.when(prev_week == F.date_sub("week_start", 7), prev_rev),
    )
    change = F.when(
        F.col("prev_week_revenue").isNotNull() & (F.col("prev_week_revenue") != 0),
        (F.col("revenue") - F.col("prev_week_revenue")) / F.col("prev_week_revenue") * 100,
    )
    return out.withColumn("change_pct", change)
