"""Row-level trip steps: validation, calendar features and trip metrics.

Each is a single ``where`` or ``withColumns``; chained, Catalyst collapses
them into one projection and one filter inside whole-stage codegen, and pushes
the plain comparisons (NOT NULL, range bounds) down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterline.functions.features import metric_columns, time_feature_columns
from meterline.functions.rules import all_pass, cap_rules, cleaning_rules


def clean_trips(df: DataFrame) -> DataFrame:
    """Keep trips that pass every validity rule; schema and repeats unchanged.

    A trip needs both timestamps, distance, fare and both zone ids (not NULL,
    not NaN), 0 < distance < 200, 0 < fare < 1000, 1-6 passengers, and a
    dropoff at least one whole second after pickup.  Idempotent.
    """
    return df.where(all_pass(cleaning_rules()))


def add_time_features(df: DataFrame) -> DataFrame:
    """Append pickup date, hour, weekday, month, year, weekend flag and day part."""
    return df.withColumns(time_feature_columns())


def add_trip_metrics(df: DataFrame, apply_caps: bool = True) -> DataFrame:
    """Append duration, speed, cost, total and tip metrics, then drop trips of
    100 mph or more and of 300 minutes or more (unless ``apply_caps`` is off)."""
    out = df.withColumns(metric_columns())
    if apply_caps:
        out = out.where(all_pass(cap_rules()))
    return out


def derive_trips(df: DataFrame) -> DataFrame:
    """Cleaning, calendar features and metrics in one lazy chain."""
    return df.transform(clean_trips).transform(add_time_features).transform(add_trip_metrics)
