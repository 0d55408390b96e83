"""Data-quality checks on raw (uncleaned) trip records and the zone lookup.

Rule failures are evaluated per row with the same named rules the cleaning
step uses, so counts and routing always agree with what cleaning keeps.
Checks that need whole-row equality (duplicates) group by all columns in a
single shuffle with map-side combining, so a record repeated very many times
collapses inside each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.features import metric_columns
from meterline.functions.rules import cap_rules, cleaning_rules, fails, first_failure
from meterline.schema import TRIP_COLUMNS
from meterline.session import bounded_broadcast
from meterline.operators.timeseries import PERIOD_END, PERIOD_START, _as_date

# Largest allowed gap between the charged total and the sum of its parts.
TOTAL_TOLERANCE = 0.005
# Charge components that make up the total; NULL parts count as 0.
TOTAL_PARTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def _kept():
    """Strict boolean: the row survives cleaning and the metric caps (needs
    the metric columns)."""
    rules = cleaning_rules() + cap_rules()
    out = None
    for rule in rules:
        ok = ~fails(rule)
        out = ok if out is None else out & ok
    return out


def with_validity(df: DataFrame) -> DataFrame:
    """Raw trips plus their metrics (uncapped) and ``reason``, the first rule
    each row breaks (NULL when it passes every rule)."""
    return df.withColumns(metric_columns()).withColumn(
        "reason", first_failure(cleaning_rules() + cap_rules())
    )


def quarantine_invalid_trips(df: DataFrame) -> DataFrame:
    """Every row that fails a rule, columns unchanged, with the first rule it breaks."""
    return with_validity(df).where(F.col("reason").isNotNull()).select(*df.columns, "reason")


def split_by_validity(df: DataFrame) -> DataFrame:
    """Raw rows with ``reason`` (NULL for valid rows): one table that a single
    write can route into valid and quarantined parts."""
    return with_validity(df).select(*df.columns, "reason")


def stage_counts(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Row counts at each stage of the trip job, from one pass over the trips.

    Trips dropped by the caps are split into the speed cap and (among the
    rest) the duration cap, so cleaned = speed + duration + enriched.
    The zone lookup's id is unique, so enrichment keeps the row count.
    """
    speed_ok, duration_ok = [~fails(r) for r in cap_rules()]
    clean = None
    for rule in cleaning_rules():
        ok = ~fails(rule)
        clean = ok if clean is None else clean & ok
    zone_rows = zones.count()
    return raw.withColumns(metric_columns()).agg(
        F.count("*").alias("raw_trips"),
        F.count_if(clean).alias("cleaned_trips"),
        F.count_if(clean & ~speed_ok).alias("removed_by_speed_cap"),
        F.count_if(clean & speed_ok & ~duration_ok).alias("removed_by_duration_cap"),
        F.count_if(clean & speed_ok & duration_ok).alias("enriched_trips"),
    ).select(
        "raw_trips",
        "cleaned_trips",
        (F.col("raw_trips") - F.col("cleaned_trips")).alias("removed_by_cleaning"),
        "removed_by_speed_cap",
        "removed_by_duration_cap",
        F.lit(zone_rows).cast("bigint").alias("zone_rows"),
        "enriched_trips",
    )


def ratecode_summary(raw: DataFrame) -> DataFrame:
    """Per rate code (NULL its own row): rows, mean fare and rows the job keeps."""
    return raw.withColumns(metric_columns()).groupBy("ratecode_id").agg(
        F.count("*").alias("trip_count"),
        F.avg("fare_amount").alias("avg_fare"),
        F.count_if(_kept()).alias("kept_trips"),
    )


def store_and_forward_share(raw: DataFrame) -> DataFrame:
    """Per vendor and pickup date: rows, rows held in the meter ("Y"),
    rows without a flag, and the held share."""
    return (
        raw.withColumn("pickup_date", F.to_date("pickup_ts"))
        .groupBy("vendor_id", "pickup_date")
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if(F.col("store_and_fwd_flag") == "Y").alias("held_trips"),
            F.count_if(F.col("store_and_fwd_flag").isNull()).alias("unknown_flag"),
        )
        .withColumn("held_share", F.col("held_trips") / F.col("trip_count"))
    )


def exact_duplicate_trips(raw: DataFrame) -> DataFrame:
    """Distinct records that occur at least twice, with their number of copies.

    All columns must match (NULL matches NULL); a sub-second difference in a
    timestamp makes records different.
    """
    cols = [c for c in TRIP_COLUMNS if c in raw.columns]
    return (
        raw.groupBy(*cols)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") >= 2)
    )


def expected_total():
    """Sum of the charge components, NULL parts counting 0."""
    total = None
    for part in TOTAL_PARTS:
        term = F.coalesce(F.col(part), F.lit(0.0))
        total = term if total is None else total + term
    return total


def total_amount_check(raw: DataFrame, tolerance: float = TOTAL_TOLERANCE) -> DataFrame:
    """Rows whose charged total differs from the sum of its parts by more than
    ``tolerance``, with the expected total and the difference."""
    return (
        raw.withColumn("expected_total", expected_total())
        .withColumn("difference", F.col("total_amount") - F.col("expected_total"))
        .where(F.abs(F.col("difference")) > tolerance)
    )


def quality_profile_by_month(raw: DataFrame) -> DataFrame:
    """Per pickup month: rows, NULL counts, failures of each cleaning rule
    (counted independently), rows the job keeps, and repeated rows.

    Rows are first collapsed to distinct records with their copy counts (one
    shuffle with map-side combining); every other count is a copy-weighted sum
    over those records, so the month totals need no second pass.
    """
    cols = [c for c in TRIP_COLUMNS if c in raw.columns]
    records = raw.groupBy(*cols).agg(F.count("*").alias("_copies"))
    copies = F.col("_copies")

    def weighted(cond):
        return F.sum(F.when(cond, copies).otherwise(F.lit(0))).cast("bigint")

    rule_cols = {
        "failed_missing": "missing_field",
        "failed_distance": "distance_range",
        "failed_fare": "fare_range",
        "failed_passengers": "passenger_range",
        "failed_duration": "non_positive_duration",
    }
    rules = {r.name: r for r in cleaning_rules()}
    return (
        records.withColumns(metric_columns())
        .withColumn("month_start", F.trunc(F.to_date("pickup_ts"), "month"))
        .groupBy("month_start")
        .agg(
            F.sum(copies).cast("bigint").alias("trip_rows"),
            weighted(F.col("passenger_count").isNull()).alias("null_passenger_count"),
            weighted(F.col("tip_amount").isNull()).alias("null_tip"),
            *[weighted(fails(rules[name])).alias(out) for out, name in rule_cols.items()],
            weighted(_kept()).alias("kept_rows"),
            F.count("*").alias("_distinct"),
        )
        .withColumn("duplicate_rows", F.col("trip_rows") - F.col("_distinct"))
        .drop("_distinct")
    )


def unknown_zone_trips(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows per role and zone id where the id is not in the lookup."""
    ids = raw.select(
        F.inline(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("pickup_location_id").alias("location_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("dropoff_location_id").alias("location_id")),
            )
        )
    ).where(F.col("location_id").isNotNull())
    counts = ids.groupBy("role", "location_id").agg(F.count("*").alias("trip_count"))
    known = bounded_broadcast(zones.select(F.col("location_id").alias("_known_id")))
    return counts.join(known, counts["location_id"] == known["_known_id"], "left_anti")


def zones_without_pickups(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Lookup rows whose id never occurs as a pickup zone in the raw trips."""
    used = raw.select(F.col("pickup_location_id").alias("_used_id")).distinct()
    return zones.join(used, zones["location_id"] == used["_used_id"], "left_anti")


def out_of_period_trips(
    raw: DataFrame, period_start: str = PERIOD_START, period_end: str = PERIOD_END
) -> DataFrame:
    """Rows per pickup date outside the period, and how many precede it."""
    start, end = _as_date(period_start), _as_date(period_end)
    pickup_date = F.to_date("pickup_ts")
    return (
        raw.where(
            (F.col("pickup_ts") < F.lit(start).cast("timestamp_ntz"))
            | (F.col("pickup_ts") >= F.date_add(F.lit(end), 1).cast("timestamp_ntz"))
        )
        .groupBy(pickup_date.alias("pickup_date"))
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if(F.col("pickup_ts") < F.lit(start).cast("timestamp_ntz")).alias("late_arrivals"),
        )
    )


def ambiguous_zone_names(zones: DataFrame) -> DataFrame:
    """Zone names (exact strings) held by two or more ids, with those ids and
    their distinct boroughs, both ascending."""
    return (
        zones.where(F.col("zone").isNotNull())
        .groupBy("zone")
        .agg(
            F.count("*").alias("id_count"),
            F.array_sort(F.collect_list("location_id")).alias("ids"),
            F.array_sort(F.collect_set("borough")).alias("boroughs"),
        )
        .where(F.col("id_count") >= 2)
    )
