"""Multi-level totals: rollups, cubes and pivots.

Trips are aggregated once at the finest level; the coarser levels are then
rolled up from those few rows, so the grouping-set expansion never touches
trip rows.  ``grouping_id`` separates a rolled-up dimension from a genuine
NULL value (such as trips whose zone is unknown).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Payment type codes reported side by side, with their column names.
PAYMENT_COLUMNS = (
    (1, "card_trips"),
    (2, "cash_trips"),
    (3, "no_charge_trips"),
    (4, "dispute_trips"),
)


def _finest(df: DataFrame, keys: list[str], revenue: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("*").alias("_n"), F.sum(revenue).alias("_rev")
    )


def monthly_borough_rollup(df: DataFrame) -> DataFrame:
    """Trips and revenue (fare + tip + tolls) per (year, month, borough), per
    (year, month) and overall, labelled "borough", "month" and "all"."""
    keys = ["pickup_year", "pickup_month", "pickup_borough"]
    fine = _finest(df, keys, "total_amount_with_tip")
    rolled = fine.rollup(*keys).agg(
        F.sum("_n").alias("trip_count"),
        F.sum("_rev").alias("revenue"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id bits: year 4, month 2, borough 1; the year-only level is not reported.
    level = (
        F.when(F.col("_gid") == 0, "borough")
        .when(F.col("_gid") == 1, "month")
        .when(F.col("_gid") == 7, "all")
    )
    return (
        rolled.withColumn("level", level)
        .where(F.col("level").isNotNull())
        .select("level", *keys, "trip_count", "revenue")
    )


def revenue_cube(df: DataFrame) -> DataFrame:
    """Trips and revenue for every subset of (pickup borough, day part,
    payment type).  ``rollup_mask`` adds 4, 2 and 1 for each rolled-up one."""
    keys = ["pickup_borough", "time_of_day", "payment_type"]
    fine = _finest(df, keys, "total_amount_with_tip")
    return fine.cube(*keys).agg(
        F.grouping_id().cast("int").alias("rollup_mask"),
        F.sum("_n").alias("trip_count"),
        F.sum("_rev").alias("revenue"),
    ).select(*keys, "rollup_mask", "trip_count", "revenue")


def payment_mix_pivot(df: DataFrame) -> DataFrame:
    """Per pickup borough, trip counts by payment type side by side (0 when
    none), other codes together, and the share paid by card."""
    known = [code for code, _ in PAYMENT_COLUMNS]
    return (
        df.groupBy("pickup_borough")
        .agg(
            *[F.count_if(F.col("payment_type") == code).alias(name) for code, name in PAYMENT_COLUMNS],
            F.count_if(~F.coalesce(F.col("payment_type").isin(*known), F.lit(False))).alias("other_trips"),
            F.count("*").alias("_n"),
        )
        .withColumn("card_share", F.col("card_trips") / F.col("_n"))
        .drop("_n")
    )
