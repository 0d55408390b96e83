"""Trips under way and shareable trips, on a few trips made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from meterline.operators.fleet import shareable_trips_by_hour, trips_under_way_by_day
from meterline.schema import TRIP_COLUMNS


def trips(spark, rows, names):
    """Trips with the named columns; all others are NULL."""
    df = spark.createDataFrame(rows, names)
    for name in ("pickup_ts", "dropoff_ts"):
        if name in df.columns:
            df = df.withColumn(name, F.col(name).cast("timestamp_ntz"))
    return df.withColumns({c: F.lit(None).cast("string") for c in TRIP_COLUMNS if c not in df.columns})


def test_peak_and_average(spark):
    rows = [
        ("2023-05-01 23:00:00", "2023-05-02 01:00:00"),
        ("2023-05-01 23:00:00", "2023-05-02 01:00:00"),  # an exact copy
        ("2023-05-01 22:30:00", "2023-05-01 23:00:00"),  # over when the next begins
        ("2023-05-03 10:00:00", "2023-05-03 10:20:00"),
        ("2023-05-03 10:10:00.5", "2023-05-03 11:10:00.5"),
        ("2023-05-03 11:05:00", "2023-05-03 12:00:00"),
        ("2023-05-04 23:00:00", "2023-05-05 00:00:00"),  # does not touch the 5th
    ]
    found = trips_under_way_by_day(trips(spark, rows, "pickup_ts string, dropoff_ts string"))
    got = {str(r.service_date): (r.peak_trips, r.peak_at, round(r.avg_trips * 1440, 6)) for r in found.collect()}
    assert got == {
        "2023-05-01": (1, dt.datetime(2023, 5, 1, 22, 30), 90),
        "2023-05-02": (1, dt.datetime(2023, 5, 2), 60),
        "2023-05-03": (2, dt.datetime(2023, 5, 3, 10, 10, 0, 500_000), 135),
        "2023-05-04": (1, dt.datetime(2023, 5, 4, 23), 60),
    }


def test_sharing_needs_time_place_and_seats(spark):
    rows = [
        # Exactly five minutes apart across an hour, six passengers together.
        ("2023-05-01 08:57:00", 1, 2, "North", "South"),
        ("2023-05-01 09:02:00", 1, 4, "North", "South"),
        # A moment too late for the one before.
        ("2023-05-01 09:07:00.000001", 1, 1, "North", "South"),
        # Too many passengers; another destination; unknown boroughs.
        ("2023-05-01 12:00:00", 1, 4, "North", "South"),
        ("2023-05-01 12:00:00", 1, 3, "North", "South"),
        ("2023-05-01 12:00:00", 1, 1, "North", "East"),
        ("2023-05-01 12:00:00", 9, 1, "Unknown", "South"),
        ("2023-05-01 12:01:00", 9, 1, "Unknown", "South"),
        ("2023-05-01 12:01:00", 8, 1, None, "South"),
    ]
    names = "pickup_ts string, pickup_location_id long, passenger_count long, pickup_borough string, dropoff_borough string"
    found = shareable_trips_by_hour(trips(spark, rows, names).withColumn("pickup_hour", F.hour("pickup_ts")))
    got = {(r.pickup_borough, r.pickup_hour): (r.trip_count, r.shareable_trips) for r in found.collect()}
    assert got == {("North", 8): (1, 1), ("North", 9): (2, 1), ("North", 12): (3, 0), ("Unknown", 12): (2, 0), (None, 12): (1, 0)}
