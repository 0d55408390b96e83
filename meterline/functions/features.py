"""Calendar features of the pickup time and per-trip metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.functions import built_once
from meterline.functions.rules import duration_seconds

# Day parts by pickup hour, bounds inclusive; every other hour is "night".
DAY_PARTS = (
    ("morning", 6, 11),
    ("afternoon", 12, 16),
    ("evening", 17, 21),
)
NIGHT = "night"


def day_part(hour: Column) -> Column:
    """Label of the day part an hour (0-23) falls in."""
    expr = None
    for label, lo, hi in DAY_PARTS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(NIGHT)


def weekend_flag(ts: Column) -> Column:
    """1 on Saturday or Sunday, else 0 (also 0 for NULL)."""
    return F.when(F.dayofweek(ts).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


@built_once
def time_feature_columns(ts: str = "pickup_ts") -> dict[str, Column]:
    t = F.col(ts)
    return {
        "pickup_date": F.to_date(t),
        "pickup_hour": F.hour(t),
        "pickup_day_of_week": F.dayofweek(t),
        "pickup_month": F.month(t),
        "pickup_year": F.year(t),
        "is_weekend": weekend_flag(t),
        "time_of_day": day_part(F.hour(t)),
    }


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator when the denominator is positive, else 0."""
    return F.when(denominator > 0, numerator / denominator).otherwise(F.lit(0.0))


def duration_minutes() -> Column:
    return duration_seconds() / 60


@built_once
def metric_columns() -> dict[str, Column]:
    """Trip metrics, each defined from input columns so they can be computed
    in one projection.  Nothing is rounded."""
    minutes = duration_minutes()
    distance = F.col("trip_distance")
    fare = F.col("fare_amount")
    tip = F.col("tip_amount")
    return {
        "trip_duration_min": minutes,
        "speed_mph": guarded_ratio(distance, minutes / 60),
        "cost_per_mile": guarded_ratio(fare, distance),
        "cost_per_minute": guarded_ratio(fare, minutes),
        "total_amount_with_tip": fare
        + F.coalesce(tip, F.lit(0.0))
        + F.coalesce(F.col("tolls_amount"), F.lit(0.0)),
        "tip_percentage": F.when(fare > 0, tip / fare * 100).otherwise(F.lit(0.0)),
    }


def week_start(date: Column) -> Column:
    """The Monday on or before a date (dayofweek: 1 Sunday ... 7 Saturday)."""
    return F.date_sub(date, (F.dayofweek(date) + 5) % 7)


_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def instant_to_ntz(col: str) -> Column:
    """The wall-clock (zone-less) time with the digits that an instant has in
    UTC, without depending on the session time zone."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({col}), {_EPOCH_NTZ})")
