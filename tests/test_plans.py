"""Physical plans: broadcast enrichment, pruned and pushed-down scans, join
strategies, and no join where zone names are not used."""

import re

from meterline.operators.zones import join_pickup_zone
from meterline.plans import job, runs
from support import normalise, sf_dir


def plan(df):
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_enrichment_broadcasts_the_lookup(spark):
    text = plan(runs.enriched_trips(spark, sf_dir("sf0.001")))
    nodes = [line for line in text.splitlines() if re.match(r"^\(\d+\) \w*Join", line)]
    assert len(nodes) == 2 and all("BroadcastHashJoin" in n for n in nodes)


def test_scan_prunes_columns_and_pushes_ranges(spark):
    text = plan(runs.run_hourly_stats(spark, sf_dir("sf0.001")))
    assert "GreaterThan(trip_distance,0.0)" in text and "LessThan(fare_amount,1000.0)" in text
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read_schema and all("store_and_fwd_flag" not in r and "congestion_surcharge" not in r for r in read_schema)


def test_unused_zone_joins_are_removed(spark):
    text = plan(runs.run_hourly_stats(spark, sf_dir("sf0.001")))
    assert "Join" not in text


def test_join_strategies_agree(spark):
    data = sf_dir("sf0.001")
    trips, zones = runs.current_trips(spark, data), runs.zones(spark, data)
    results = {}
    for strategy, operator in [("broadcast", "BroadcastHashJoin"), ("merge", "SortMergeJoin"),
                               ("shuffle_hash", "ShuffledHashJoin")]:
        df = join_pickup_zone(trips, zones, strategy)
        assert operator in plan(df)
        results[strategy] = normalise([tuple(r) for r in df.collect()])
    assert results["broadcast"] == results["merge"] == results["shuffle_hash"]


def test_daily_window_runs_on_aggregated_rows(spark):
    text = plan(runs.run_daily_summary(spark, sf_dir("sf0.001")))
    window_at = text.index("Window")
    aggregate_at = text.index("HashAggregate")
    assert window_at < aggregate_at


def test_trips_are_shuffled_before_zone_names_join(spark):
    data = sf_dir("sf0.001")
    enriched = job.enriched_from_sources(spark, [f"{data}/taxi_trips.parquet"], [], f"{data}/taxi_zones.parquet")
    plan = enriched._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RebalancePartitions") == 1
    assert plan.rindex("Join LeftOuter") < plan.index("RebalancePartitions")
