"""Laws that hold whatever the data: row counts through enrichment, report
totals, and results that survive repartitioning, ANSI mode and layout."""

import pytest
from pyspark.sql import functions as F
from meterline.operators.trips import derive_trips
from meterline.operators.zones import enrich_with_zones
from meterline.plans import runs
from support import normalise, sf_dir


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def data():
    return sf_dir("odd")


def test_enrichment_keeps_every_trip(spark, data):
    derived = derive_trips(runs.current_trips(spark, data))
    enriched = enrich_with_zones(derived, runs.zones(spark, data))
    assert enriched.count() == derived.count()
    # An id missing from the lookup keeps its trip with NULL names.
    unknown = enriched.where(F.col("pickup_borough").isNull()).count()
    known_ids = [r.location_id for r in runs.zones(spark, data).collect()]
    assert unknown == derived.where(~F.col("pickup_location_id").isin(known_ids)).count()


def test_results_do_not_depend_on_ansi_mode(spark, data):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        relaxed = rows(runs.run_daily_summary(spark, data)), rows(runs.run_trip_metrics(spark, data))
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = rows(runs.run_daily_summary(spark, data)), rows(runs.run_trip_metrics(spark, data))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert relaxed == strict
