"""Row-level rules: the cleaning, feature and metric steps on hand-built trips."""

import datetime as dt

import pytest
from pyspark.sql import Row

from meterline.operators.trips import add_time_features, add_trip_metrics, clean_trips
from meterline.schema import TRIP_SCHEMA

BASE = dict(
    vendor_id=1,
    pickup_ts=dt.datetime(2023, 1, 15, 8, 30),
    dropoff_ts=dt.datetime(2023, 1, 15, 9, 0),
    passenger_count=2,
    trip_distance=5.0,
    ratecode_id=1,
    store_and_fwd_flag="N",
    pickup_location_id=161,
    dropoff_location_id=237,
    payment_type=1,
    fare_amount=25.0,
    extra=0.0,
    mta_tax=0.5,
    tip_amount=5.0,
    tolls_amount=0.0,
    improvement_surcharge=0.3,
    total_amount=30.8,
    congestion_surcharge=0.0,
    airport_fee=0.0,
)


def trips(spark, *overrides):
    rows = [{**BASE, **o} for o in (overrides or ({},))]
    return spark.createDataFrame([Row(**r) for r in rows], TRIP_SCHEMA)


def kept(spark, **override):
    return clean_trips(trips(spark, override)).count() == 1


def test_base_trip_is_kept(spark):
    assert kept(spark)


@pytest.mark.parametrize(
    "override",
    [
        {"trip_distance": 0.0},
        {"trip_distance": 250.0},
        {"trip_distance": 200.0},
        {"trip_distance": float("nan")},
        {"fare_amount": -10.0},
        {"fare_amount": 0.0},
        {"fare_amount": 1000.0},
        {"fare_amount": float("nan")},
        {"passenger_count": 0},
        {"passenger_count": 7},
        {"passenger_count": None},
        {"pickup_ts": None},
        {"dropoff_ts": None},
        {"trip_distance": None},
        {"fare_amount": None},
        {"pickup_location_id": None},
        {"dropoff_location_id": None},
        {"dropoff_ts": dt.datetime(2023, 1, 15, 8, 30)},
        {"dropoff_ts": dt.datetime(2023, 1, 15, 8, 0)},
        {
            "pickup_ts": dt.datetime(2023, 1, 15, 8, 30, 0, 100000),
            "dropoff_ts": dt.datetime(2023, 1, 15, 8, 30, 0, 900000),
        },
    ],
)
def test_invalid_trips_are_dropped(spark, override):
    assert not kept(spark, **override)


@pytest.mark.parametrize(
    "override",
    [{"trip_distance": 199.9}, {"fare_amount": 999.99}, {"passenger_count": 1}, {"passenger_count": 6},
     {"tip_amount": None, "tolls_amount": None}],
)
def test_boundary_trips_are_kept(spark, override):
    assert kept(spark, **override)


def test_cleaning_is_idempotent(spark):
    df = trips(spark, {}, {"fare_amount": 0.0}, {"passenger_count": None}, {})
    once = clean_trips(df)
    assert sorted(clean_trips(once).collect()) == sorted(once.collect())
    assert once.count() == 2


def test_time_features_of_base_trip(spark):
    row = add_time_features(clean_trips(trips(spark))).first()
    assert row.pickup_date == dt.date(2023, 1, 15)
    assert row.pickup_hour == 8
    assert row.pickup_day_of_week == 1  # a Sunday
    assert row.pickup_month == 1
    assert row.pickup_year == 2023
    assert row.is_weekend == 1
    assert row.time_of_day == "morning"


@pytest.mark.parametrize(
    "hour,label",
    [(5, "night"), (6, "morning"), (11, "morning"), (12, "afternoon"), (16, "afternoon"),
     (17, "evening"), (21, "evening"), (22, "night"), (0, "night")],
)
def test_day_parts(spark, hour, label):
    ts = dt.datetime(2023, 1, 16, hour, 10)
    row = add_time_features(trips(spark, {"pickup_ts": ts, "dropoff_ts": ts + dt.timedelta(minutes=5)})).first()
    assert row.time_of_day == label


@pytest.mark.parametrize("day,flag", [(13, 0), (14, 1), (15, 1), (16, 0)])
def test_weekend_flag(spark, day, flag):
    ts = dt.datetime(2023, 1, day, 10, 0)
    row = add_time_features(trips(spark, {"pickup_ts": ts, "dropoff_ts": ts + dt.timedelta(minutes=5)})).first()
    assert row.is_weekend == flag


def test_metrics_of_base_trip(spark):
    row = add_trip_metrics(add_time_features(clean_trips(trips(spark)))).first()
    assert row.trip_duration_min == 30.0
    assert row.speed_mph == 10.0
    assert row.cost_per_mile == 5.0
    assert row.cost_per_minute == pytest.approx(25 / 30)
    assert row.total_amount_with_tip == 30.0
    assert row.tip_percentage == 20.0


def test_null_tip_and_tolls(spark):
    row = add_trip_metrics(trips(spark, {"tip_amount": None, "tolls_amount": None})).first()
    assert row.total_amount_with_tip == 25.0
    assert row.tip_percentage is None


def test_caps_drop_exact_limits(spark):
    # 50 miles in 30 minutes is exactly 100 mph; 300 minutes is exactly the cap.
    fast = {"trip_distance": 50.0}
    long = {"dropoff_ts": dt.datetime(2023, 1, 15, 13, 30)}
    assert add_trip_metrics(trips(spark, fast)).count() == 0
    assert add_trip_metrics(trips(spark, long)).count() == 0
    just_under = {"dropoff_ts": dt.datetime(2023, 1, 15, 13, 29, 59)}
    assert add_trip_metrics(trips(spark, just_under)).count() == 1


def test_zero_duration_without_cleaning_gives_zero_ratios(spark):
    row = add_trip_metrics(trips(spark, {"dropoff_ts": BASE["pickup_ts"]})).first()
    assert row.speed_mph == 0.0
    assert row.cost_per_minute == 0.0


def test_whole_second_truncation(spark):
    # 00.9 s to 01.1 s counts as one whole second.
    p = dt.datetime(2023, 1, 15, 8, 30, 0, 900000)
    d = dt.datetime(2023, 1, 15, 8, 30, 1, 100000)
    row = add_trip_metrics(trips(spark, {"pickup_ts": p, "dropoff_ts": d}), apply_caps=False).first()
    assert row.trip_duration_min == pytest.approx(1 / 60)


@pytest.mark.parametrize(
    "override,reason",
    [
        ({}, None),
        ({"fare_amount": None, "trip_distance": 0.0}, "missing_field"),
        ({"trip_distance": 0.0, "fare_amount": -1.0}, "distance_range"),
        ({"fare_amount": 1000.0, "passenger_count": 0}, "fare_range"),
        ({"passenger_count": None, "dropoff_ts": BASE["pickup_ts"]}, "passenger_range"),
        ({"dropoff_ts": BASE["pickup_ts"]}, "non_positive_duration"),
        ({"trip_distance": 50.0}, "speed_cap"),
        ({"dropoff_ts": dt.datetime(2023, 1, 15, 13, 30)}, "duration_cap"),
    ],
)
def test_first_broken_rule_is_reported(spark, override, reason):
    from meterline.operators.quality import quarantine_invalid_trips

    got = [r.reason for r in quarantine_invalid_trips(trips(spark, override)).collect()]
    assert got == ([] if reason is None else [reason])
