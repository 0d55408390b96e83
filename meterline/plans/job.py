"""The batch trip job: read both trip layouts and the zone lookup, clean,
derive and enrich the trips, and write five tables.

Two ways to share the enriched trips between the five outputs:

* ``reuse="table"`` (default): the partitioned ``trips_cleaned`` table is
  written first and the four reports read it back.  Each report then scans
  only the few Parquet columns it needs, nothing is held in executor memory,
  and a lost executor costs a re-read of files, not a recomputation.  The
  hourly and daily reports share one scan: it stores counts and sums by date,
  hour and zone, from which both are made.
* ``reuse="cache"``: the enriched trips are persisted (memory, spilling to
  disk) and released in a ``finally`` block, even when a write fails.

Every table is overwritten as a whole, so a repeated run, or a run after a
failed one, leaves the same five tables.  A job that others read from while it
runs should release its tables instead: a failed run then changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from meterline.functions.features import time_feature_columns
from meterline.operators.reports import (
    daily_summary_of_parts,
    driver_patterns,
    hour_zone_parts,
    hourly_stats_of_parts,
    zone_revenue,
)
from meterline.operators.trips import clean_trips, derive_trips
from meterline.operators.zones import enrich_with_zones
from meterline.schema import ENRICHED_SCHEMA
from meterline.session import scratch_location
from meterline.sources.releases import current_release, new_release
from meterline.sources.sinks import read_table, rebalanced, write_partitioned, write_table
from meterline.sources.trips import read_zones, scan_trip_files

REPORTS = {
    "hourly_stats": hourly_stats_of_parts,
    "zone_revenue": zone_revenue,
    "daily_summary": daily_summary_of_parts,
    "driver_patterns": driver_patterns,
}
# Reports made from stored counts and sums by date, hour and zone; the others read the trips.
FROM_PARTS = {"hourly_stats", "daily_summary"}
TRIPS_TABLE = "trips_cleaned"
TABLE_NAMES = [TRIPS_TABLE, *REPORTS]


def enriched_from_sources(
    spark: SparkSession,
    current: str | Sequence[str],
    legacy: str | Sequence[str],
    zones_path: str,
) -> DataFrame:
    trips = scan_trip_files(spark, current=current, legacy=legacy)
    return enrich_with_zones(derive_trips(together_by_date(trips)), read_zones(spark, zones_path))


def together_by_date(trips: DataFrame) -> DataFrame:
    """Recorded trips regrouped by pickup date, for ``write_tables(..., by_date=True)``.

    Metrics and zone names, derived afterwards, then need not be shuffled."""
    date = {"pickup_date": time_feature_columns()["pickup_date"]}
    return rebalanced(trips.transform(clean_trips).withColumns(date), list(date))


def write_tables(
    enriched: DataFrame,
    output_root: str,
    fmt: str = "parquet",
    reuse: str = "table",
    reports: Mapping[str, Callable[[DataFrame], DataFrame]] = REPORTS,
    by_date: bool = False,
) -> dict[str, int]:
    """Write the enriched trips and the reports on them below ``output_root``;
    returns the rows that each table holds.

    With ``by_date`` the trips lie together by pickup date already."""
    if reuse not in ("table", "cache"):
        raise ValueError("reuse must be 'table' or 'cache'")
    spark = enriched.sparkSession
    root = output_root.rstrip("/")
    trips_location = f"{root}/{TRIPS_TABLE}"
    counts: dict[str, int] = {}

    def write_reports(trips: DataFrame) -> None:
        with scratch_location(spark, "hour_zone_parts") as folder:
            parts = hour_zone_parts(trips)
            parts.write.parquet(folder)
            parts = spark.read.schema(parts.schema).parquet(folder)
            for name, report in reports.items():
                write_table(report(parts if name in FROM_PARTS else trips), f"{root}/{name}", fmt=fmt)
                # Counting a written Parquet table reads only the file footers.
                counts[name] = spark.read.format(fmt).load(f"{root}/{name}").count()

    if reuse == "cache":
        enriched.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_partitioned(enriched, trips_location, fmt=fmt, rebalance=not by_date)
        written = read_table(spark, trips_location, ENRICHED_SCHEMA, fmt=fmt)
        counts[TRIPS_TABLE] = written.count()
        write_reports(enriched if reuse == "cache" else written)
    finally:
        if reuse == "cache":
            enriched.unpersist()
    return counts


def run_batch_job(
    spark: SparkSession,
    current: str | Sequence[str],
    legacy: str | Sequence[str],
    zones_path: str,
    output_root: str,
    fmt: str = "parquet",
    reuse: str = "table",
    release: bool = False,
) -> DataFrame:
    """Run the whole job and return one row per table written with the rows
    it holds afterwards (``table_name``, ``row_count``).

    With ``release`` the five tables become a new release at ``output_root``;
    if the run fails, readers of ``released_tables`` keep the previous one.
    """
    enriched = enriched_from_sources(spark, current, legacy, zones_path)
    if release:
        counts = release_tables(enriched, output_root, fmt=fmt, reuse=reuse, by_date=True)
    else:
        counts = write_tables(enriched, output_root, fmt=fmt, reuse=reuse, by_date=True)
    return spark.createDataFrame(
        [(name, counts[name]) for name in TABLE_NAMES], "table_name string, row_count bigint"
    )


def release_tables(enriched: DataFrame, root: str, **options) -> dict[str, int]:
    """``write_tables`` as one release: readers see all tables of this run or none."""
    with new_release(enriched.sparkSession, root) as folder:
        return write_tables(enriched, folder, **options)


def released_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The five tables of the current release, by name."""
    folder = current_release(spark, root)
    return {
        name: read_table(spark, f"{folder}/{name}", ENRICHED_SCHEMA if name == TRIPS_TABLE else None, fmt=fmt)
        for name in TABLE_NAMES
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Command line: ``python -m meterline.plans.job --current ... --zones ... --output ...``."""
    import argparse

    parser = argparse.ArgumentParser(description="Clean, enrich and report trip records.")
    parser.add_argument("--current", nargs="*", default=[], help="trip files of the current layout (globs allowed)")
    parser.add_argument("--legacy", nargs="*", default=[], help="trip files of the older layout")
    parser.add_argument("--zones", required=True, help="zone lookup (Parquet)")
    parser.add_argument("--output", required=True, help="folder for the five tables")
    parser.add_argument("--format", default="parquet", help="output format")
    parser.add_argument("--reuse", choices=("table", "cache"), default="table")
    parser.add_argument("--release", action="store_true", help="release the tables together; a failed run changes nothing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("meterline-trip-job").getOrCreate()
    counts = run_batch_job(
        spark, args.current, args.legacy, args.zones, args.output, fmt=args.format, reuse=args.reuse, release=args.release
    )
    for row in counts.collect():
        print(f"{row.table_name}\t{row.row_count}")


if __name__ == "__main__":
    main()
