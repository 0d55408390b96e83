"""Trips priced far above what is usual on their route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.quantiles import exact_group_quantile
from meterline.session import bounded_broadcast, cut_lineage

# Routes need this many trips before their median price is trusted.
MIN_ROUTE_TRIPS = 20
# A trip is anomalous above this multiple of its route's median cost per mile.
PRICE_MULTIPLE = 3.0

ROUTE_KEYS = ["pickup_location_id", "dropoff_location_id"]
ANOMALY_COLUMNS = [
    "vendor_id",
    "pickup_ts",
    "dropoff_ts",
    "pickup_location_id",
    "dropoff_location_id",
    "trip_distance",
    "fare_amount",
    "cost_per_mile",
]


def fare_anomalies(
    df: DataFrame, min_trips: int = MIN_ROUTE_TRIPS, multiple: float = PRICE_MULTIPLE
) -> DataFrame:
    """Trips whose cost per mile exceeds ``multiple`` times the exact lower
    median of their zone-id route, for routes with at least ``min_trips`` trips.

    The medians are exact and computed without gathering a route's trips in
    one task (see ``exact_group_quantile``); the per-route medians, one row
    per route, are stored, so that the size check before their broadcast and
    the join don't rank the trips again.
    """
    trips = df.select(*ANOMALY_COLUMNS)
    medians = exact_group_quantile(trips, ROUTE_KEYS, "cost_per_mile", 0.5, min_count=min_trips)
    medians = medians.select(
        *[F.col(k).alias(f"_m_{k}") for k in ROUTE_KEYS], F.col("quantile").alias("route_median")
    )
    medians = bounded_broadcast(cut_lineage(medians))
    cond = None
    for k in ROUTE_KEYS:
        c = trips[k] == medians[f"_m_{k}"]
        cond = c if cond is None else cond & c
    return (
        trips.join(medians, cond, "inner")
        .where(F.col("cost_per_mile") > F.lit(multiple) * F.col("route_median"))
        .select(*ANOMALY_COLUMNS, "route_median")
    )
