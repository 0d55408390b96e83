"""Writes: overwrite semantics, date partitions, the whole job, and quarantine routing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from meterline.plans import runs
from meterline.plans.job import TABLE_NAMES
from support import normalise, sf_dir


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_overwrite_replaces_table(spark):
    loc = tempfile.mkdtemp(prefix="sink-")
    data = sf_dir("sf0.001")
    got = runs.run_sink_overwrite(spark, data, location=loc)
    want = runs.run_hourly_stats(spark, data)
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in want.schema]
    assert rows(got) == rows(want)
    assert [r.pickup_hour for r in got.collect()][:3] == [r.pickup_hour for r in want.collect()][:3]


def test_partitioned_write_has_one_folder_per_date(spark):
    loc = tempfile.mkdtemp(prefix="by-date-")
    data = sf_dir("sf0.001")
    back = runs.run_partitioned_trips_write(spark, data, location=loc)
    enriched = runs.enriched_trips(spark, data)
    dates = {r.pickup_date for r in enriched.select("pickup_date").distinct().collect()}
    folders = {d for d in os.listdir(loc) if d.startswith("pickup_date=")}
    assert folders == {f"pickup_date={d.isoformat()}" for d in dates}
    assert rows(back) == rows(enriched)
    one = min(dates)
    pruned = back.where(F.col("pickup_date") == one)
    text = spark._jvm.PythonSQLUtils.explainString(pruned._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(pickup_date" in text
    assert rows(pruned) == rows(enriched.where(F.col("pickup_date") == one))


def test_batch_job_is_repeatable_in_both_modes(spark):
    data = sf_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="job-")
    first = {r.table_name: r.row_count for r in runs.run_batch_job_tables(spark, data, output_root=root).collect()}
    again = {r.table_name: r.row_count for r in runs.run_batch_job_tables(spark, data, output_root=root).collect()}
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs().keySet())
    cached = {
        r.table_name: r.row_count
        for r in runs.run_batch_job_tables(spark, data, output_root=tempfile.mkdtemp(prefix="job-cache-"), reuse="cache").collect()
    }
    # The cached intermediate is released when the job ends.
    assert set(spark.sparkContext._jsc.getPersistentRDDs().keySet()) == persisted_before
    assert set(first) == set(TABLE_NAMES)
    assert first == again == cached
    assert first["trips_cleaned"] == spark.read.parquet(os.path.join(root, "trips_cleaned")).count()
    assert any(d.startswith("pickup_date=") for d in os.listdir(os.path.join(root, "trips_cleaned")))


def test_quarantine_and_valid_rows_cover_the_input(spark):
    data = sf_dir("odd")
    loc = tempfile.mkdtemp(prefix="validation-")
    quarantined = runs.run_quarantine_invalid_trips(spark, data, location=loc)
    valid = spark.read.parquet(os.path.join(loc, "outcome=valid"))
    raw = runs.current_trips(spark, data)
    assert quarantined.count() + valid.count() == raw.count()
    assert rows(valid.drop("reason")) == rows(runs.run_trip_metrics(spark, data).select(*raw.columns))


def test_models_still_train_after_the_job(spark):
    from meterline.operators import predictions

    data = sf_dir("sf0.001")
    runs.run_batch_job_tables(spark, data, output_root=tempfile.mkdtemp(prefix="job-then-model-"))
    assert predictions.tip_prediction(runs.enriched_trips(spark, data)).count() > 0


def test_overwrite_in_another_format(spark):
    loc = tempfile.mkdtemp(prefix="sink-orc-")
    data = sf_dir("sf0.001")
    got = runs.run_sink_overwrite(spark, data, location=loc, fmt="orc")
    assert rows(got) == rows(runs.run_hourly_stats(spark, data))


def test_job_command_line(spark, capsys):
    from meterline.plans import job

    data = sf_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="job-cli-")
    job.main([
        "--current", os.path.join(data, "taxi_trips.parquet"),
        "--legacy", os.path.join(data, "taxi_trips_legacy.parquet"),
        "--zones", os.path.join(data, "taxi_zones.parquet"),
        "--output", out,
    ])
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(printed) == set(TABLE_NAMES)
