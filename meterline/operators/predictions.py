"""Predictive jobs on enriched trips: fare, tipping and duration models,
next-day hourly demand forecasts, and zone demand clusters.

Models are Spark ML estimators (distributed training passes).  Trips are
split into training and held-out parts by a seeded random split; every model
job returns its predictions for the held-out trips, so its quality is
measured on trips it did not see.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.timeseries import _as_date
from meterline.session import cut_lineage

SPLIT_SEED = 20230701
HELD_OUT_FRACTION = 0.2
HISTORY_DAYS = 7
# Candidate L2 strengths for the tipping model.
TIP_REGULARISATION = [0.01, 0.1, 1.0]
CLUSTERS = 4
CLUSTER_SEED = 11
HOURS = list(range(24))

TRIP_KEYS = ["vendor_id", "pickup_ts", "dropoff_ts", "pickup_location_id", "dropoff_location_id"]


def _split(df: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    train, test = df.randomSplit([1 - HELD_OUT_FRACTION, HELD_OUT_FRACTION], seed)
    return train, test


def _fit(spec, train: DataFrame):
    """Fit on the training trips, kept in memory (spilling to disk) only
    while the estimator makes its passes over them."""
    train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return spec.fit(train)
    finally:
        train.unpersist()


# Columns the models read; projecting to them first keeps the cached
# training data and the deterministic split small.
MODEL_COLUMNS = TRIP_KEYS + [
    "trip_distance",
    "trip_duration_min",
    "fare_amount",
    "tip_amount",
    "payment_type",
    "is_weekend",
    "pickup_hour",
    "pickup_day_of_week",
]


def _zone_indexer() -> StringIndexer:
    """Every zone id of the training trips as a category of its own; ids that
    only held-out trips have share one more."""
    return StringIndexer(inputCols=["pickup_location_id", "dropoff_location_id"], outputCols=["_pu", "_do"], handleInvalid="keep")


def _with_categories(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "_hour": F.col("pickup_hour").cast("double"),
            "_dow": (F.col("pickup_day_of_week") - 1).cast("double"),
        }
    )


def _encoder(inputs: list[str]) -> OneHotEncoder:
    return OneHotEncoder(
        inputCols=inputs, outputCols=[f"{c}_vec" for c in inputs], handleInvalid="keep", dropLast=True
    )


def fare_prediction(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Linear fare model on distance, duration, pickup and dropoff zone, hour
    and weekday; predictions for the held-out trips."""
    data = _with_categories(df.select(*MODEL_COLUMNS)).withColumn("label", F.col("fare_amount"))
    cats = ["_pu", "_do", "_hour", "_dow"]
    assembler = VectorAssembler(
        inputCols=["trip_distance", "trip_duration_min", "is_weekend"] + [f"{c}_vec" for c in cats],
        outputCol="features",
    )
    model_spec = Pipeline(stages=[_zone_indexer(), _encoder(cats), assembler, LinearRegression(regParam=0.01, maxIter=50)])
    train, test = _split(data, seed)
    model = _fit(model_spec, train)
    return model.transform(test).select(
        *TRIP_KEYS, "trip_distance", "trip_duration_min", "fare_amount", F.col("prediction").alias("predicted_fare")
    )


def tip_prediction(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Logistic model of whether a card-paid trip is tipped, from fare,
    distance, duration, zones, hour and weekday; held-out predictions with
    the tip probability."""
    card = df.select(*MODEL_COLUMNS).where(F.col("payment_type") == 1)
    data = _with_categories(card).withColumn(
        "label", F.when(F.col("tip_amount") > 0, 1.0).otherwise(0.0)
    )
    cats = ["_pu", "_do", "_hour", "_dow"]
    assembler = VectorAssembler(
        inputCols=["fare_amount", "trip_distance", "trip_duration_min", "is_weekend"]
        + [f"{c}_vec" for c in cats],
        outputCol="raw_features",
    )
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    logistic = LogisticRegression(maxIter=50)
    # The regularisation strength is chosen on a validation part of the
    # training trips by held-out log-loss, so weak features are not overfit.
    model_spec = TrainValidationSplit(
        estimator=Pipeline(stages=[_zone_indexer(), _encoder(cats), assembler, scaler, logistic]),
        estimatorParamMaps=ParamGridBuilder().addGrid(logistic.regParam, TIP_REGULARISATION).build(),
        evaluator=MulticlassClassificationEvaluator(metricName="logLoss"),
        trainRatio=0.8,
        seed=seed,
        parallelism=len(TIP_REGULARISATION),
    )
    train, test = _split(data, seed)
    model = _fit(model_spec, train)
    return model.transform(test).select(
        *TRIP_KEYS,
        "fare_amount",
        (F.col("label") > 0).alias("tipped"),
        vector_to_array("probability")[1].alias("tip_probability"),
        (F.col("prediction") > 0).alias("predicted_tipped"),
    )


def trip_duration_prediction(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Linear model of trip duration from pickup and dropoff zone, pickup hour
    and weekday (no distance); held-out predictions in minutes."""
    data = _with_categories(df.select(*MODEL_COLUMNS)).withColumn("label", F.col("trip_duration_min"))
    cats = ["_pu", "_do", "_hour", "_dow"]
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in cats], outputCol="features")
    model_spec = Pipeline(stages=[_zone_indexer(), _encoder(cats), assembler, LinearRegression(regParam=0.01, maxIter=50)])
    train, test = _split(data, seed)
    model = _fit(model_spec, train)
    return model.transform(test).select(
        *TRIP_KEYS, "trip_duration_min", F.col("prediction").alias("predicted_duration_min")
    )


def covered_period(daily: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First and last date of ``pickup_date, n`` rows with at least half the
    median day's trips, so that a few stray records don't stretch the period."""
    usual = daily.agg(F.median("n")).first()[0]
    if usual is None:
        return None
    return tuple(daily.where(F.col("n") >= usual / 2).agg(F.min("pickup_date"), F.max("pickup_date")).first())


def hourly_demand_forecast(
    df: DataFrame,
    period_start: str | dt.date | None = None,
    period_end: str | dt.date | None = None,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Next-day pickups of every borough and hour, forecast as the mean of the
    same hour over the ``history_days`` preceding days (days without trips
    count as zero), for every date from ``period_start + history_days`` to
    the day after ``period_end``.

    The period is that of the trips unless given.  ``actual_trips`` is NULL for
    the day after it, which is not known yet.
    """
    hourly = cut_lineage(df.groupBy("pickup_borough", "pickup_date", "pickup_hour").agg(F.count("*").alias("n")))
    found = covered_period(hourly.groupBy("pickup_date").agg(F.sum("n").alias("n"))) or (dt.date(1970, 1, 2), dt.date(1970, 1, 1))
    start = _as_date(period_start) if period_start else found[0]
    end = _as_date(period_end) if period_end else found[1]
    counts = hourly.where(F.col("pickup_date").between(F.lit(start), F.lit(end)))
    first, last = start + dt.timedelta(days=history_days), end + dt.timedelta(days=1)
    dates = F.sequence(F.lit(first), F.lit(last)) if first <= last else F.array().cast("array<date>")
    # A zero for every borough, date and hour; each count joins the dates it
    # helps to forecast and its own.
    every = (
        counts.select("pickup_borough").distinct()
        .withColumn("forecast_date", F.explode(dates))
        .select("pickup_borough", "forecast_date", F.explode(F.array(*map(F.lit, HOURS))).alias("pickup_hour"), F.lit(0).alias("past"), F.lit(0).alias("own"))
    )
    ahead = counts.select(
        "pickup_borough", F.posexplode(F.sequence("pickup_date", F.date_add("pickup_date", history_days))).alias("k", "forecast_date"), "pickup_hour", "n"
    ).select(
        "pickup_borough", "forecast_date", "pickup_hour",
        F.when(F.col("k") > 0, F.col("n")).otherwise(0).alias("past"), F.when(F.col("k") == 0, F.col("n")).otherwise(0).alias("own"),
    ).where(F.col("forecast_date").between(F.lit(first), F.lit(last)))
    return every.union(ahead).groupBy("pickup_borough", "forecast_date", "pickup_hour").agg(
        (F.sum("past") / F.lit(float(history_days))).alias("forecast_trips"),
        F.when(F.col("forecast_date") <= F.lit(end), F.sum("own")).cast("bigint").alias("actual_trips"),
    )


def zone_demand_profiles(df: DataFrame) -> DataFrame:
    """Per pickup zone: trips and the share of its pickups in each hour (0-23)."""
    hourly = df.groupBy("pickup_location_id").pivot("pickup_hour", HOURS).agg(F.count(F.lit(1)))
    counts = [F.coalesce(F.col(str(h)), F.lit(0)) for h in HOURS]
    total = sum(counts[1:], counts[0])
    return hourly.select(
        "pickup_location_id",
        total.alias("trips"),
        F.array(*[c / total for c in counts]).alias("profile"),
    )


def zone_demand_clusters(df: DataFrame, k: int = CLUSTERS, seed: int = CLUSTER_SEED) -> DataFrame:
    """K-means clusters of pickup zones by their normalised 24-hour demand
    profile, with each zone's busiest hour and distance to its centre."""
    # One row per zone: materialised once so fitting and assigning clusters
    # do not each recompute the profiles from the trips.
    profiles = cut_lineage(zone_demand_profiles(df)).withColumn("features", array_to_vector("profile"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(profiles)
    return model.transform(profiles).select(
        "pickup_location_id",
        F.col("cluster").cast("int").alias("cluster"),
        "trips",
        F.array_position("profile", F.array_max("profile")).cast("int").alias("_p"),
        "profile",
    ).select(
        "pickup_location_id", "cluster", "trips", (F.col("_p") - 1).alias("peak_hour"), "profile"
    )
