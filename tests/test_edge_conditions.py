"""Jobs under unusual conditions: other time zones and file splits, clean
input without any failing row, new months and large zone ids."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from meterline.operators import graph, predictions, quality
from meterline.plans import maintenance, runs
from meterline.session import fresh_location
from meterline.streaming import feed


@pytest.fixture
def data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_month_load_in_another_time_zone(spark, data):
    trips = runs.enriched_trips(spark, data)
    month = trips.where("pickup_date between date'2023-02-01' and date'2023-02-28'")
    expected = month.count()
    at = fresh_location(spark, "month")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        maintenance.load_month(trips, at, 2023, 2)
        loaded = spark.read.parquet(f"{at}/pickup_date=*").count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert loaded == expected > 0


def test_quarantine_of_clean_trips_is_empty(spark, data, monkeypatch):
    good = quality.split_by_validity(runs.current_trips(spark, data)).where("reason is null").drop("reason")
    monkeypatch.setattr(runs, "current_trips", lambda *_: good)
    got = runs.run_quarantine_invalid_trips(spark, data)
    assert got.count() == 0 and "reason" in got.columns


def test_late_table_without_late_messages(spark):
    root = fresh_location(spark, "feed")
    empty = spark.createDataFrame([], feed.FEED_SCHEMA)
    feed.late_messages(empty).withColumn("feed_batch", F.lit(0)).write.partitionBy("feed_batch").parquet(feed.FeedLocations(root).late)
    assert feed.read_late_messages(spark, root).count() == 0


def test_sample_does_not_depend_on_file_splits(spark, data):
    whole = sorted(map(str, runs.run_sampled_borough_fare(spark, data).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        split = sorted(map(str, runs.run_sampled_borough_fare(spark, data).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert split == whole and whole


def test_forecast_follows_a_new_month(spark):
    day = lambda n: dt.date(2024, 5, 1) + dt.timedelta(days=n)
    rows = [("A", day(n), 8) for n in range(40) for _ in range(3)] + [("A", dt.date(2008, 12, 31), 8)]
    got = predictions.hourly_demand_forecast(spark.createDataFrame(rows, "pickup_borough string, pickup_date date, pickup_hour int"))
    last = got.where(F.col("forecast_date") == F.lit(day(40)))
    assert got.agg(F.max("forecast_date")).first()[0] == day(40)
    assert last.count() == 24
    assert last.where("pickup_hour = 8").first()[3:] == (3.0, None)


def test_large_zone_ids_are_categories_of_their_own(spark):
    rows = [(z, z, 5.0 + (z == 901)) for z in (900, 901) for _ in range(5)]
    trips = spark.createDataFrame(rows, "pickup_location_id long, dropoff_location_id long, fare double")
    seen = predictions._zone_indexer().fit(trips).transform(trips).select("pickup_location_id", "_pu").distinct()
    assert seen.count() == seen.select("_pu").distinct().count() == 2


def test_graph_jobs_raise_when_they_do_not_converge(spark):
    trips = spark.createDataFrame(
        [(a, a + 1) for a in range(6) for _ in range(60)], "pickup_location_id long, dropoff_location_id long"
    )
    with pytest.raises(RuntimeError):
        graph.route_components(trips, max_iter=1)
    with pytest.raises(RuntimeError):
        graph.pagerank(trips, max_iter=1, tol=1e-12)
