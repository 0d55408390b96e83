"""One entry point per report or check, over a folder of Parquet tables.

Each ``run_*`` function takes a session and a data folder holding
``taxi_trips``, ``taxi_trips_legacy``, ``trip_feed`` and ``taxi_zones`` (one
``<name>.parquet`` each) and returns a lazy DataFrame.  Functions that write
take an output location; without one they use a fresh folder under the
cluster's shared checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import (
    anomalies,
    approx,
    breakdowns,
    fleet,
    graph,
    models,
    predictions,
    quality,
    reports,
    rollups,
    timeseries,
)
from meterline.operators.trips import add_time_features, clean_trips, derive_trips
from meterline.operators.zones import enrich_with_zones, join_pickup_zone
from meterline.plans import maintenance
from meterline.plans.job import run_batch_job
from meterline.schema import ENRICHED_SCHEMA
from meterline.session import fresh_location, table_path
from meterline.sources.sinks import read_table, write_partitioned, write_table
from meterline.sources.trips import (
    CURRENT_LAYOUT,
    LEGACY_LAYOUT,
    exact_glob,
    read_feed,
    read_feed_stream,
    read_layout,
    read_zones,
    scan_trip_files,
    to_canonical,
)
from meterline.streaming import feed, feed_stats
from meterline.streaming.ledger import Ledger

log = logging.getLogger(__name__)

TRIPS = "taxi_trips"
LEGACY_TRIPS = "taxi_trips_legacy"
FEED = "trip_feed"
ZONES = "taxi_zones"


# --- Inputs ---------------------------------------------------------------

def current_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips of the current layout under canonical names and types."""
    return read_layout(spark, table_path(data_dir, TRIPS), CURRENT_LAYOUT)


def legacy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips of the older layout under canonical names and types."""
    return read_layout(spark, table_path(data_dir, LEGACY_TRIPS), LEGACY_LAYOUT)


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zones(spark, table_path(data_dir, ZONES))


def enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, derived and zone-enriched current-layout trips."""
    return enrich_with_zones(derive_trips(current_trips(spark, data_dir)), zones(spark, data_dir))


# --- Row-level steps --------------------------------------------------------

def run_scan_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_trip_files(
        spark, current=table_path(data_dir, TRIPS), legacy=table_path(data_dir, LEGACY_TRIPS)
    )


def run_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trips(current_trips(spark, data_dir))


def run_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_time_features(clean_trips(current_trips(spark, data_dir)))


def run_trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_trips(current_trips(spark, data_dir))


def run_zone_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_trips(spark, data_dir)


def run_legacy_layout_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_with_zones(derive_trips(legacy_trips(spark, data_dir)), zones(spark, data_dir))


def run_known_pickup_zone_trips(
    spark: SparkSession, data_dir: str, strategy: str = "broadcast"
) -> DataFrame:
    return join_pickup_zone(current_trips(spark, data_dir), zones(spark, data_dir), strategy)


# --- Reports of the trip job ------------------------------------------------

def run_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_stats(enriched_trips(spark, data_dir))


def run_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zone_revenue(enriched_trips(spark, data_dir))


def run_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_summary(enriched_trips(spark, data_dir))


def run_driver_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.driver_patterns(enriched_trips(spark, data_dir))


def run_month_hour_profile(spark: SparkSession, data_dir: str, month: int = 1) -> DataFrame:
    return reports.month_hour_profile(enriched_trips(spark, data_dir), month)


def run_borough_avg_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.borough_avg_fare(enriched_trips(spark, data_dir))


def run_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.stage_counts(current_trips(spark, data_dir), zones(spark, data_dir))


# --- Sinks and the whole job --------------------------------------------------

def run_sink_overwrite(
    spark: SparkSession, data_dir: str, location: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Write the hourly report twice to one location (the second write
    replaces the first) and read it back."""
    location = location or fresh_location(spark, "hourly_stats")
    report = run_hourly_stats(spark, data_dir)
    write_table(report, location, fmt=fmt, mode="overwrite")
    write_table(report, location, fmt=fmt, mode="overwrite")
    return read_table(spark, location, fmt=fmt).orderBy("pickup_date", "pickup_hour")


def run_partitioned_trips_write(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write enriched trips partitioned by pickup date and read them back."""
    location = location or fresh_location(spark, "trips_by_date")
    write_partitioned(enriched_trips(spark, data_dir), location)
    return read_table(spark, location, ENRICHED_SCHEMA)


def run_batch_job_tables(
    spark: SparkSession, data_dir: str, output_root: str | None = None, reuse: str = "table"
) -> DataFrame:
    return run_batch_job(
        spark,
        current=table_path(data_dir, TRIPS),
        legacy=table_path(data_dir, LEGACY_TRIPS),
        zones_path=table_path(data_dir, ZONES),
        output_root=output_root or fresh_location(spark, "trip_job"),
        reuse=reuse,
    )


# --- Further reports ------------------------------------------------------------

def run_top_routes_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.top_routes_per_borough(enriched_trips(spark, data_dir))


def run_daily_revenue_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.daily_revenue_gap_filled(enriched_trips(spark, data_dir))


def run_zone_rolling_28d_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.zone_rolling_28d_revenue(enriched_trips(spark, data_dir))


def run_week_over_week_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.week_over_week_borough(enriched_trips(spark, data_dir))


def run_monthly_borough_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.monthly_borough_rollup(enriched_trips(spark, data_dir))


def run_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.revenue_cube(enriched_trips(spark, data_dir))


def run_payment_mix_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.payment_mix_pivot(enriched_trips(spark, data_dir))


def run_card_tipping_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.card_tipping_by_hour(enriched_trips(spark, data_dir))


def run_busiest_hour_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.busiest_hour_per_zone(enriched_trips(spark, data_dir))


def run_zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.zone_net_flow(enriched_trips(spark, data_dir))


def run_borough_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.borough_hour_of_week(enriched_trips(spark, data_dir))


def run_route_matrix_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.route_matrix_by_id(enriched_trips(spark, data_dir))


def run_vendor_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.vendor_daily_share(enriched_trips(spark, data_dir))


def run_airport_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.airport_trip_summary(enriched_trips(spark, data_dir), zones(spark, data_dir))


def run_borough_pair_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.borough_pair_speed_by_hour(enriched_trips(spark, data_dir))


def run_trip_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.trip_distance_histogram(enriched_trips(spark, data_dir))


def run_fare_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.fare_anomalies(enriched_trips(spark, data_dir))


# --- Approximate summaries --------------------------------------------------------

def run_approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_fare_quantiles(enriched_trips(spark, data_dir))


def run_approx_daily_distinct_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_distinct_pickup_zones(enriched_trips(spark, data_dir))


def run_approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_routes(enriched_trips(spark, data_dir))


def run_sampled_borough_fare(
    spark: SparkSession, data_dir: str, seed: int = approx.SAMPLE_SEED
) -> DataFrame:
    """Sample the trips at the scan, so that only the sampled hundredth is
    derived and joined."""
    raw = spark.read.schema(CURRENT_LAYOUT).parquet(table_path(data_dir, TRIPS))
    sampled = derive_trips(to_canonical(approx.sample_scan(raw, seed=seed)))
    return approx.borough_fare_estimates(enrich_with_zones(sampled, zones(spark, data_dir)))


# --- Data quality ---------------------------------------------------------------------

def run_ratecode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ratecode_summary(current_trips(spark, data_dir))


def run_store_and_forward_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.store_and_forward_share(current_trips(spark, data_dir))


def run_quarantine_invalid_trips(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Route raw trips into valid rows and a quarantine with reasons, in one
    pass and one write: the output is partitioned by ``outcome`` so the
    ``outcome=valid`` and ``outcome=quarantine`` folders are separate tables.
    Returns the quarantine read back and logs its row count."""
    location = location or fresh_location(spark, "trip_validation")
    routed = quality.split_by_validity(current_trips(spark, data_dir)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    )
    write_table(routed, location, partition_by=["outcome"])
    # Read from the top with its schema: without any failing trip there is no quarantine folder.
    quarantined = read_table(spark, location, routed.schema).where("outcome = 'quarantine'").drop("outcome")
    log.info("quarantined %d trips at %s", quarantined.count(), location)
    return quarantined


def run_exact_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.exact_duplicate_trips(current_trips(spark, data_dir))


def run_total_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.total_amount_check(current_trips(spark, data_dir))


def run_quality_profile_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_profile_by_month(current_trips(spark, data_dir))


def run_legacy_quality_profile_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same profile over the older file layout; both results can be stacked."""
    return quality.quality_profile_by_month(legacy_trips(spark, data_dir))


def run_unknown_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_zone_trips(current_trips(spark, data_dir), zones(spark, data_dir))


def run_zones_without_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.zones_without_pickups(current_trips(spark, data_dir), zones(spark, data_dir))


def run_out_of_period_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.out_of_period_trips(current_trips(spark, data_dir))


def run_ambiguous_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ambiguous_zone_names(zones(spark, data_dir))


# --- Fleet use ---------------------------------------------------------------------------

def run_trips_under_way_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.trips_under_way_by_day(derive_trips(current_trips(spark, data_dir)))


def run_shareable_trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.shareable_trips_by_hour(enriched_trips(spark, data_dir))


# --- Live feed -------------------------------------------------------------------------

def run_feed_dedup(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Stream the feed through the message deduplicator into a table and
    read the table back."""
    location = location or fresh_location(spark, "feed_dedup")
    feed.start_feed_dedup(spark, exact_glob(table_path(data_dir, FEED)), location).awaitTermination()
    return feed.read_deduped(spark, location)


def _ingest(spark: SparkSession, data_dir: str, root: str | None, parts=None, consumers=()) -> str:
    root = root or fresh_location(spark, "feed")
    source = exact_glob(table_path(data_dir, FEED))
    feed.start_feed_ingest(spark, source, zones(spark, data_dir), root, parts=parts, consumers=consumers).awaitTermination()
    return root


def run_feed_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the feed into the trips table and read the table back."""
    return feed.read_ingested_trips(spark, _ingest(spark, data_dir, root))


def run_vendor_settlement_ledger(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the feed, post each vendor's daily takings as they become final,
    and close the ledger at the end of the feed."""
    root = root or fresh_location(spark, "ledger")
    ledger = Ledger(spark, f"{root}/ledger")
    _ingest(spark, data_dir, root, consumers=[ledger.post])
    ledger.close()
    return ledger.read()


def run_feed_late_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the feed and read back the late-record table."""
    return feed.read_late_messages(spark, _ingest(spark, data_dir, root))


def run_feed_hourly_stats(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the feed with its hourly counts and sums, and add them up."""
    root = _ingest(spark, data_dir, root, {"hourly": feed_stats.hourly_parts})
    return feed_stats.hourly_totals(feed.read_parts(spark, root, "hourly", feed_stats.HOURLY_PARTS))


def run_feed_zone_demand(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the feed with its pickups per zone and window, and add them up."""
    root = _ingest(spark, data_dir, root, {"demand": feed_stats.demand_parts})
    return feed_stats.demand_totals(feed.read_parts(spark, root, "demand", feed_stats.DEMAND_PARTS))


def run_feed_arrival_latency(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Stream the feed's delays into sketches per arrival hour, and merge them."""
    location = location or fresh_location(spark, "feed_arrival_latency")
    stream = read_feed_stream(spark, exact_glob(table_path(data_dir, FEED)))
    feed_stats.start_parts(stream, feed_stats.latency_parts, location).awaitTermination()
    return feed_stats.latency_totals(feed_stats.read_started_parts(spark, location, feed_stats.LATENCY_PARTS))


def run_feed_vendor_sessions(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Stream the feed into slices of vendor activity, and join them into the
    sessions of every message received so far, open ones included."""
    location = location or fresh_location(spark, "feed_vendor_sessions")
    stream = read_feed_stream(spark, exact_glob(table_path(data_dir, FEED)))
    feed_stats.start_parts(stream, feed_stats.session_parts, location).awaitTermination()
    return feed_stats.session_totals(feed_stats.read_started_parts(spark, location, feed_stats.SESSION_PARTS))


# --- Maintained tables -------------------------------------------------------------------

# Months the current trip files cover.
LOAD_MONTHS = [(2023, m) for m in range(1, 7)]


def run_incremental_month_load(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Load enriched trips month by month into a date-partitioned table and
    read the table back."""
    location = location or fresh_location(spark, "trips_by_month")
    maintenance.load_months(enriched_trips(spark, data_dir), location, LOAD_MONTHS)
    return maintenance.read_loaded_trips(spark, location)


def feed_trips_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """First copies of the feed messages that pass every rule, enriched (batch)."""
    messages = feed.first_copies(read_feed(spark, table_path(data_dir, FEED)))
    kept, _ = feed.route_feed_trips(messages, zones(spark, data_dir))
    return kept


def run_daily_summary_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the daily summary of the trip files, merge the feed trips into
    it, and read the merged table back."""
    root = root or fresh_location(spark, "daily_summary_merge")
    maintenance.build_daily_summary(enriched_trips(spark, data_dir), root)
    maintenance.merge_feed_trips(feed_trips_enriched(spark, data_dir), root)
    return maintenance.read_daily_summary(spark, root)


# --- Zone graphs ----------------------------------------------------------------------------

def run_zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.pagerank(enriched_trips(spark, data_dir))


def run_route_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.route_components(enriched_trips(spark, data_dir))


# --- Models ------------------------------------------------------------------------------------

def run_fare_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.fare_linear_fit(enriched_trips(spark, data_dir))


def run_fare_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.fare_prediction(enriched_trips(spark, data_dir))


def run_tip_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.tip_prediction(enriched_trips(spark, data_dir))


def run_trip_duration_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.trip_duration_prediction(enriched_trips(spark, data_dir))


def run_hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.hourly_demand_forecast(enriched_trips(spark, data_dir))


def run_zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.zone_demand_clusters(enriched_trips(spark, data_dir))
