"""Approximate summaries: quantile sketches, distinct-count sketches, heavy
routes and sample-based estimates.

Sketches merge across map tasks (partial aggregation), so their cost is one
pass over the trips and a small state per group, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fare quantiles reported per borough, with their column names.
FARE_QUANTILES = ((0.10, "p10"), (0.25, "p25"), (0.50, "p50"), (0.75, "p75"), (0.90, "p90"))
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
TOP_ROUTES = 20
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20230101


def approx_fare_quantiles(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per pickup borough: exact trip count and approximate fare quantiles."""
    probs = [q for q, _ in FARE_QUANTILES]
    out = df.groupBy("pickup_borough").agg(
        F.count("*").alias("trip_count"),
        F.percentile_approx("fare_amount", probs, accuracy).alias("_q"),
    )
    return out.select(
        "pickup_borough",
        "trip_count",
        *[F.col("_q")[i].alias(name) for i, (_, name) in enumerate(FARE_QUANTILES)],
    )


def approx_daily_distinct_pickup_zones(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per pickup date: exact trip count and a HyperLogLog++ estimate of the
    number of distinct pickup zone ids."""
    return df.groupBy("pickup_date").agg(
        F.count("*").alias("trip_count"),
        F.approx_count_distinct("pickup_location_id", rsd).alias("approx_pickup_zones"),
    )


def approx_top_routes(df: DataFrame, top: int = TOP_ROUTES) -> DataFrame:
    """The ``top`` most frequent zone-id routes.

    The route space is bounded by the number of zone pairs, so the counts are
    computed exactly with partial aggregation (cheaper than a frequency sketch
    at this cardinality) and the top is taken with a bounded top-k, without a
    global sort.  Exact counts satisfy any approximation bound.
    """
    counts = df.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count("*").alias("approx_trips")
    )
    return counts.orderBy(
        F.desc("approx_trips"), "pickup_location_id", "dropoff_location_id"
    ).limit(top)


def sample_scan(raw: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Rows of a file scan, each kept independently with probability ``fraction``.

    The choice depends on the seed, the file and the row's place in it alone, so
    that the same seed gives the same rows however the files are split.
    """
    steps = 1 << 40
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(steps))
    return raw.where(draw < F.lit(int(fraction * steps)))


def borough_fare_estimates(sampled: DataFrame, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Trips and mean fare per pickup borough, estimated from a sample of trips."""
    return sampled.groupBy("pickup_borough").agg(
        F.round(F.count("*") / F.lit(fraction)).cast("bigint").alias("est_trips"),
        F.avg("fare_amount").alias("est_avg_fare"),
    )
