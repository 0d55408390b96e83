"""Maintained tables: restartable month loads and the idempotent daily merge."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from meterline.plans import maintenance, runs
from meterline.sources.sinks import replace_partitions
from support import normalise, sf_dir


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def enriched(spark):
    return runs.enriched_trips(spark, sf_dir("odd"))


def test_month_load_restarts_cleanly(spark, enriched):
    clean = tempfile.mkdtemp(prefix="months-clean-")
    maintenance.load_months(enriched, clean, runs.LOAD_MONTHS)
    want = rows(maintenance.read_loaded_trips(spark, clean))
    in_period = enriched.where(F.col("pickup_date").between(dt.date(2023, 1, 1), dt.date(2023, 6, 30)))
    assert want == rows(in_period)

    # Two months done, the third stopped after writing part of its dates.
    loc = tempfile.mkdtemp(prefix="months-restart-")
    maintenance.load_months(enriched, loc, runs.LOAD_MONTHS[:2])
    start, end = maintenance.month_bounds(2023, 3)
    partial = enriched.where((F.col("pickup_ts") >= start) & (F.col("pickup_ts") < end)).where(
        F.dayofmonth("pickup_date") <= 10
    ).limit(50)
    replace_partitions(partial, loc, ["pickup_date"])
    loaded = maintenance.load_months(enriched, loc, runs.LOAD_MONTHS)
    assert loaded == ["2023-03", "2023-04", "2023-05", "2023-06"]
    assert rows(maintenance.read_loaded_trips(spark, loc)) == want

    # Repeating after success loads nothing and changes nothing.
    assert maintenance.load_months(enriched, loc, runs.LOAD_MONTHS) == []
    assert rows(maintenance.read_loaded_trips(spark, loc)) == want


def test_merge_is_idempotent_and_incremental(spark, enriched):
    data = sf_dir("odd")
    feed_trips = runs.feed_trips_enriched(spark, data)

    once = tempfile.mkdtemp(prefix="merge-once-")
    maintenance.build_daily_summary(enriched, once)
    before = {r.pickup_date: r for r in maintenance.read_daily_summary(spark, once).collect()}
    changed = maintenance.merge_feed_trips(feed_trips, once)
    merged = rows(maintenance.read_daily_summary(spark, once))
    assert changed

    # Untouched dates keep their stored rows.
    after = {r.pickup_date: r for r in maintenance.read_daily_summary(spark, once).collect()}
    for date, row in before.items():
        if date not in changed:
            assert after[date] == row

    # Merging the same feed again changes nothing.
    assert maintenance.merge_feed_trips(feed_trips, once) == []
    assert rows(maintenance.read_daily_summary(spark, once)) == merged

    # Merging in two steps gives the same table as one merge.
    twice = tempfile.mkdtemp(prefix="merge-twice-")
    maintenance.build_daily_summary(enriched, twice)
    first_half = feed_trips.where(F.col("msg_id") % 2 == 0)
    maintenance.merge_feed_trips(first_half, twice)
    maintenance.merge_feed_trips(feed_trips, twice)
    assert rows(maintenance.read_daily_summary(spark, twice)) == merged
