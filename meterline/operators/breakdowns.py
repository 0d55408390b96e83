"""Further breakdowns of enriched trips: routes, zones, vendors, airports,
hours and distance bands.

Each aggregates trips first (partial aggregation before the shuffle) and only
then ranks, shares or joins the small aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.session import bounded_broadcast

# How many routes per pickup borough the busiest-routes report keeps (by rank).
TOP_ROUTES_PER_BOROUGH = 10
# service_zone value that marks an airport zone in the lookup.
AIRPORT_SERVICE_ZONE = "Airport"
# Trip-distance bands in miles, [lower, upper); the last band is open-ended.
DISTANCE_BANDS = (
    ("0-1", 0.0, 1.0),
    ("1-2", 1.0, 2.0),
    ("2-5", 2.0, 5.0),
    ("5-10", 5.0, 10.0),
    ("10-20", 10.0, 20.0),
    ("20+", 20.0, None),
)


def top_routes_per_borough(df: DataFrame, top: int = TOP_ROUTES_PER_BOROUGH) -> DataFrame:
    """The busiest routes out of each pickup borough, ranked by trip count.

    ``route_rank`` is 1 + the number of routes of the borough with more trips,
    so ties share a rank and may give more than ``top`` rows.
    """
    routes = (
        df.where(F.col("pickup_borough").isNotNull())
        .groupBy("pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("total_amount_with_tip").alias("total_revenue"),
        )
    )
    by_count = Window.partitionBy("pickup_borough").orderBy(F.desc("trip_count"))
    return (
        routes.withColumn("route_rank", F.rank().over(by_count))
        .where(F.col("route_rank") <= top)
        .select(
            "pickup_borough",
            "pickup_zone",
            "dropoff_borough",
            "dropoff_zone",
            "route_rank",
            "trip_count",
            "total_revenue",
        )
    )


def card_tipping_by_hour(df: DataFrame) -> DataFrame:
    """Tipping frequency and size of card-paid trips per pickup hour and weekend flag."""
    return (
        df.where(F.col("payment_type") == 1)
        .groupBy("pickup_hour", "is_weekend")
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if(F.col("tip_amount") > 0).alias("_tipped"),
            F.avg("tip_percentage").alias("avg_tip_pct"),
            F.avg("tip_amount").alias("avg_tip_amount"),
        )
        .select(
            "pickup_hour",
            "is_weekend",
            "trip_count",
            (F.col("_tipped") / F.col("trip_count")).alias("tipped_share"),
            "avg_tip_pct",
            "avg_tip_amount",
        )
    )


def busiest_hour_per_zone(df: DataFrame) -> DataFrame:
    """Per pickup zone, the hour with most pickups (smallest hour on ties)."""
    hourly = df.groupBy("pickup_location_id", "pickup_hour").agg(F.count("*").alias("n"))
    best = F.max(F.struct(F.col("n"), (-F.col("pickup_hour")).alias("neg_hour")))
    return hourly.groupBy("pickup_location_id").agg(
        best.alias("_best"), F.sum("n").alias("zone_trips")
    ).select(
        "pickup_location_id",
        (-F.col("_best.neg_hour")).cast("int").alias("busiest_hour"),
        F.col("_best.n").alias("trip_count"),
        "zone_trips",
    )


def zone_net_flow(df: DataFrame) -> DataFrame:
    """Per zone and date: pickups (by pickup date), dropoffs (by dropoff date)
    and the net inflow.  One pass: each trip yields its two zone-date events."""
    events = F.array(
        F.struct(
            F.col("pickup_location_id").alias("location_id"),
            F.to_date("pickup_ts").alias("flow_date"),
            F.lit(1).alias("p"),
            F.lit(0).alias("d"),
        ),
        F.struct(
            F.col("dropoff_location_id").alias("location_id"),
            F.to_date("dropoff_ts").alias("flow_date"),
            F.lit(0).alias("p"),
            F.lit(1).alias("d"),
        ),
    )
    return (
        df.select(F.inline(events))
        .groupBy("location_id", "flow_date")
        .agg(F.sum("p").cast("bigint").alias("pickups"), F.sum("d").cast("bigint").alias("dropoffs"))
        .withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))
    )


def borough_hour_of_week(df: DataFrame) -> DataFrame:
    """Trips, mean speed and mean duration per pickup borough, weekday and hour."""
    return df.groupBy("pickup_borough", "pickup_day_of_week", "pickup_hour").agg(
        F.count("*").alias("trip_count"),
        F.avg("speed_mph").alias("avg_speed_mph"),
        F.avg("trip_duration_min").alias("avg_duration_min"),
    )


def route_matrix_by_id(df: DataFrame) -> DataFrame:
    """Origin-destination matrix by zone id, every route with trips."""
    return df.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count("*").alias("trip_count"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_duration_min").alias("avg_duration_min"),
        F.sum("total_amount_with_tip").alias("total_revenue"),
    )


def vendor_daily_share(df: DataFrame) -> DataFrame:
    """Each vendor's trips per pickup date and share of that date's trips."""
    per_vendor = df.groupBy("pickup_date", "vendor_id").agg(F.count("*").alias("trip_count"))
    day = Window.partitionBy("pickup_date")
    return per_vendor.withColumn(
        "share", F.col("trip_count") / F.sum("trip_count").over(day)
    )


def airport_trip_summary(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips from and to airport zones, per airport and direction.

    A trip between two airports, or within one, counts in both directions.
    """
    airports = bounded_broadcast(
        zones.where(F.col("service_zone") == AIRPORT_SERVICE_ZONE).select(
            F.col("location_id").alias("_airport_id")
        )
    )
    legs = df.select(
        F.inline(
            F.array(
                F.struct(F.col("pickup_location_id").alias("location_id"), F.lit("from").alias("direction")),
                F.struct(F.col("dropoff_location_id").alias("location_id"), F.lit("to").alias("direction")),
            )
        ),
        "fare_amount",
        "total_amount_with_tip",
        "trip_duration_min",
    )
    return (
        legs.join(airports, legs["location_id"] == airports["_airport_id"], "left_semi")
        .groupBy("location_id", "direction")
        .agg(
            F.count("*").alias("trip_count"),
            F.avg("fare_amount").alias("avg_fare"),
            F.avg("total_amount_with_tip").alias("avg_total"),
            F.avg("trip_duration_min").alias("avg_duration_min"),
        )
    )


def borough_pair_speed_by_hour(df: DataFrame) -> DataFrame:
    """Mean speed and cost per mile between pickup and dropoff boroughs by hour."""
    return df.groupBy("pickup_borough", "dropoff_borough", "pickup_hour").agg(
        F.count("*").alias("trip_count"),
        F.avg("speed_mph").alias("avg_speed_mph"),
        F.avg("cost_per_mile").alias("avg_cost_per_mile"),
    )


def distance_band(distance: str = "trip_distance"):
    """Label of the distance band a trip falls in."""
    d = F.col(distance)
    expr = None
    for label, lo, hi in DISTANCE_BANDS:
        cond = (d >= lo) if hi is None else ((d >= lo) & (d < hi))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def trip_distance_histogram(df: DataFrame) -> DataFrame:
    """Trips per day part and distance band, with the band's share of the day part."""
    counts = (
        df.withColumn("band", distance_band())
        .groupBy("time_of_day", "band")
        .agg(F.count("*").alias("trip_count"))
    )
    part = Window.partitionBy("time_of_day")
    return counts.withColumn("share", F.col("trip_count") / F.sum("trip_count").over(part))
