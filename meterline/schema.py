"""Declared schemas: the canonical trip record and the physical file layouts.

Trip files come in layouts that differ in column spelling and storage types.
Every layout is read with its own declared schema (no inference) and mapped to
one canonical record, ``TRIP_SCHEMA``, by name (case-insensitive) and cast.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TS = TimestampNTZType()


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Canonical trip record: the names and types every job works with.
TRIP_SCHEMA = _struct(
    ("vendor_id", BIGINT),
    ("pickup_ts", TS),
    ("dropoff_ts", TS),
    ("passenger_count", BIGINT),
    ("trip_distance", DOUBLE),
    ("ratecode_id", BIGINT),
    ("store_and_fwd_flag", STRING),
    ("pickup_location_id", BIGINT),
    ("dropoff_location_id", BIGINT),
    ("payment_type", BIGINT),
    ("fare_amount", DOUBLE),
    ("extra", DOUBLE),
    ("mta_tax", DOUBLE),
    ("tip_amount", DOUBLE),
    ("tolls_amount", DOUBLE),
    ("improvement_surcharge", DOUBLE),
    ("total_amount", DOUBLE),
    ("congestion_surcharge", DOUBLE),
    ("airport_fee", DOUBLE),
)
TRIP_COLUMNS = TRIP_SCHEMA.fieldNames()

# Meter column names as delivered, mapped to canonical names.  Names not listed
# keep their (lower-cased) spelling.  Matching ignores case.
METER_TO_CANONICAL = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_ts",
    "tpep_dropoff_datetime": "dropoff_ts",
    "ratecodeid": "ratecode_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}

# Current monthly files (2023 onwards): passengers and rate code stored as double.
CURRENT_LAYOUT = _struct(
    ("VendorID", BIGINT),
    ("tpep_pickup_datetime", TS),
    ("tpep_dropoff_datetime", TS),
    ("passenger_count", DOUBLE),
    ("trip_distance", DOUBLE),
    ("RatecodeID", DOUBLE),
    ("store_and_fwd_flag", STRING),
    ("PULocationID", BIGINT),
    ("DOLocationID", BIGINT),
    ("payment_type", BIGINT),
    ("fare_amount", DOUBLE),
    ("extra", DOUBLE),
    ("mta_tax", DOUBLE),
    ("tip_amount", DOUBLE),
    ("tolls_amount", DOUBLE),
    ("improvement_surcharge", DOUBLE),
    ("total_amount", DOUBLE),
    ("congestion_surcharge", DOUBLE),
    ("airport_fee", DOUBLE),
)

# Older monthly files: integer passengers and rate code, 32-bit zone ids and a
# differently spelled airport surcharge.
LEGACY_LAYOUT = _struct(
    ("VendorID", BIGINT),
    ("tpep_pickup_datetime", TS),
    ("tpep_dropoff_datetime", TS),
    ("passenger_count", BIGINT),
    ("trip_distance", DOUBLE),
    ("RatecodeID", BIGINT),
    ("store_and_fwd_flag", STRING),
    ("PULocationID", INT),
    ("DOLocationID", INT),
    ("payment_type", BIGINT),
    ("fare_amount", DOUBLE),
    ("extra", DOUBLE),
    ("mta_tax", DOUBLE),
    ("tip_amount", DOUBLE),
    ("tolls_amount", DOUBLE),
    ("improvement_surcharge", DOUBLE),
    ("total_amount", DOUBLE),
    ("congestion_surcharge", DOUBLE),
    ("Airport_fee", DOUBLE),
)

# Live feed messages: delivery metadata plus the trip columns without surcharges.
FEED_LAYOUT = _struct(
    ("feed_offset", BIGINT),
    ("msg_id", BIGINT),
    ("received_at", TS),
    ("VendorID", BIGINT),
    ("tpep_pickup_datetime", TS),
    ("tpep_dropoff_datetime", TS),
    ("passenger_count", DOUBLE),
    ("trip_distance", DOUBLE),
    ("RatecodeID", DOUBLE),
    ("store_and_fwd_flag", STRING),
    ("PULocationID", BIGINT),
    ("DOLocationID", BIGINT),
    ("payment_type", BIGINT),
    ("fare_amount", DOUBLE),
    ("tip_amount", DOUBLE),
    ("tolls_amount", DOUBLE),
    ("total_amount", DOUBLE),
)

FEED_META_COLUMNS = ["feed_offset", "msg_id", "received_at"]
# Trip columns a feed message carries (canonical names, canonical order).
FEED_TRIP_COLUMNS = [
    "vendor_id",
    "pickup_ts",
    "dropoff_ts",
    "passenger_count",
    "trip_distance",
    "ratecode_id",
    "store_and_fwd_flag",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
]
FEED_SCHEMA = StructType(
    [StructField("feed_offset", BIGINT), StructField("msg_id", BIGINT), StructField("received_at", TS)]
    + [TRIP_SCHEMA[c] for c in FEED_TRIP_COLUMNS]
)

# Zone lookup as delivered (Parquet or CSV with a header row).
ZONE_LAYOUT = _struct(
    ("LocationID", BIGINT),
    ("Borough", STRING),
    ("Zone", STRING),
    ("service_zone", STRING),
)
ZONE_SCHEMA = _struct(
    ("location_id", BIGINT),
    ("borough", STRING),
    ("zone", STRING),
    ("service_zone", STRING),
)

# Columns appended by the derivation steps, in output order.
TIME_FEATURE_COLUMNS = [
    "pickup_date",
    "pickup_hour",
    "pickup_day_of_week",
    "pickup_month",
    "pickup_year",
    "is_weekend",
    "time_of_day",
]
METRIC_COLUMNS = [
    "trip_duration_min",
    "speed_mph",
    "cost_per_mile",
    "cost_per_minute",
    "total_amount_with_tip",
    "tip_percentage",
]
ZONE_NAME_COLUMNS = ["pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone"]
ENRICHED_COLUMNS = TRIP_COLUMNS + TIME_FEATURE_COLUMNS + METRIC_COLUMNS + ZONE_NAME_COLUMNS


def canonical_name(physical: str) -> str:
    """Canonical name of a delivered column (case-insensitive)."""
    lowered = physical.lower()
    return METER_TO_CANONICAL.get(lowered, lowered)


# Types of the derived columns, for reading written enriched tables back with
# a declared schema.
DERIVED_SCHEMA = _struct(
    ("pickup_date", DATE),
    ("pickup_hour", INT),
    ("pickup_day_of_week", INT),
    ("pickup_month", INT),
    ("pickup_year", INT),
    ("is_weekend", INT),
    ("time_of_day", STRING),
    ("trip_duration_min", DOUBLE),
    ("speed_mph", DOUBLE),
    ("cost_per_mile", DOUBLE),
    ("cost_per_minute", DOUBLE),
    ("total_amount_with_tip", DOUBLE),
    ("tip_percentage", DOUBLE),
    ("pickup_borough", STRING),
    ("pickup_zone", STRING),
    ("dropoff_borough", STRING),
    ("dropoff_zone", STRING),
)
ENRICHED_SCHEMA = StructType(list(TRIP_SCHEMA.fields) + list(DERIVED_SCHEMA.fields))
