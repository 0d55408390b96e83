"""Readers: both trip layouts as one table, the CSV lookup, and results that
do not depend on the session time zone."""

import os
import tempfile

from pyspark.sql import functions as F

from meterline.plans import runs
from meterline.schema import TRIP_SCHEMA, ZONE_LAYOUT, ZONE_SCHEMA
from meterline.sources.trips import layout_type_report, read_zone_csv, scan_trip_files
from support import normalise, sf_dir


def test_both_layouts_read_as_one_table(spark):
    data = sf_dir("odd")
    cur = os.path.join(data, "taxi_trips.parquet")
    old = os.path.join(data, "taxi_trips_legacy.parquet")
    both = scan_trip_files(spark, current=cur, legacy=old)
    assert both.schema == TRIP_SCHEMA
    n_cur = spark.read.parquet(cur).count()
    n_old = spark.read.parquet(old).count()
    assert both.count() == n_cur + n_old
    fees = spark.read.parquet(old).agg(F.count("Airport_fee")).first()[0]
    assert scan_trip_files(spark, legacy=old).agg(F.count("airport_fee")).first()[0] == fees


def test_layout_report_lists_casts(spark):
    data = sf_dir("sf0.001")
    report = {
        (r.layout, r.column_name): (r.stored_type, r.declared_type)
        for r in layout_type_report(
            spark,
            {"current": os.path.join(data, "taxi_trips.parquet"),
             "legacy": os.path.join(data, "taxi_trips_legacy.parquet")},
        ).collect()
    }
    assert report[("current", "passenger_count")] == ("double", "bigint")
    assert report[("current", "ratecode_id")] == ("double", "bigint")
    assert report[("legacy", "pickup_location_id")] == ("int", "bigint")
    assert ("legacy", "passenger_count") not in report


def test_zone_csv_round_trip(spark):
    # made-up lookup rows with the awkward values real lookups carry
    zones = [
        (1, "Fenwick Field", "Belmere East", "Airport"),
        (2, "Elmstead", "Crown Heights/North ", "Outer Zone"),
        (3, "Brightwater", "Église Square, \"Old\"", "Core Zone"),
        (264, "Unknown", "N/A", None),
        (265, "Unknown", None, None),
    ]
    loc = tempfile.mkdtemp(prefix="zones-csv-")
    (
        spark.createDataFrame(zones, ZONE_LAYOUT).write.mode("overwrite")
        .option("header", True).option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).csv(loc)
    )
    back = read_zone_csv(spark, loc)
    assert back.schema == ZONE_SCHEMA
    assert sorted(tuple(r) for r in back.collect()) == sorted(zones, key=lambda z: z[0])


def test_results_do_not_depend_on_session_time_zone(spark):
    data = sf_dir("odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        eastern = normalise([tuple(r) for r in runs.run_trip_metrics(spark, data).collect()])
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = normalise([tuple(r) for r in runs.run_trip_metrics(spark, data).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert eastern == utc


def test_files_of_the_wrong_layout_are_refused(spark):
    import pytest

    cur = os.path.join(sf_dir("sf0.001"), "taxi_trips.parquet")
    with pytest.raises(ValueError, match="layout declares"):
        scan_trip_files(spark, legacy=cur)
