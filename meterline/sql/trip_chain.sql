-- Canonical, cleaned, derived and enriched trips over a raw trip table
-- ({trips_table}) and taxi_zones, written for DuckDB.  Each query file
-- selects from these CTEs.
{prefix}trips AS (
  SELECT {passthrough}
    CAST(VendorID AS BIGINT) AS vendor_id,
    CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_ts,
    CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_ts,
    CAST(passenger_count AS BIGINT) AS passenger_count,
    CAST(trip_distance AS DOUBLE) AS trip_distance,
    CAST(RatecodeID AS BIGINT) AS ratecode_id,
    store_and_fwd_flag,
    CAST(PULocationID AS BIGINT) AS pickup_location_id,
    CAST(DOLocationID AS BIGINT) AS dropoff_location_id,
    CAST(payment_type AS BIGINT) AS payment_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge,
    {airport_fee} AS airport_fee
  FROM {trips_table}
),
{prefix}secs AS (
  SELECT *, epoch_us(dropoff_ts) // 1000000 - epoch_us(pickup_ts) // 1000000 AS _dur_s
  FROM {prefix}trips
),
{prefix}cleaned AS (
  SELECT * EXCLUDE (_dur_s) FROM {prefix}secs
  WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
    AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
    AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
    AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
    AND trip_distance > 0 AND trip_distance < 200
    AND fare_amount > 0 AND fare_amount < 1000
    AND passenger_count > 0 AND passenger_count <= 6
    AND _dur_s > 0
),
{prefix}featured AS (
  SELECT *,
    CAST(pickup_ts AS DATE) AS pickup_date,
    CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour,
    CAST(dayofweek(pickup_ts) + 1 AS INTEGER) AS pickup_day_of_week,
    CAST(month(pickup_ts) AS INTEGER) AS pickup_month,
    CAST(year(pickup_ts) AS INTEGER) AS pickup_year,
    CAST(CASE WHEN dayofweek(pickup_ts) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
    CASE WHEN hour(pickup_ts) BETWEEN 6 AND 11 THEN 'morning'
         WHEN hour(pickup_ts) BETWEEN 12 AND 16 THEN 'afternoon'
         WHEN hour(pickup_ts) BETWEEN 17 AND 21 THEN 'evening'
         ELSE 'night' END AS time_of_day
  FROM {prefix}cleaned
),
{prefix}durations AS (
  SELECT *,
    (epoch_us(dropoff_ts) // 1000000 - epoch_us(pickup_ts) // 1000000) / 60.0 AS trip_duration_min
  FROM {prefix}featured
),
{prefix}uncapped AS (
  SELECT *,
    CASE WHEN trip_duration_min > 0 THEN trip_distance / (trip_duration_min / 60) ELSE 0.0 END AS speed_mph,
    CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance ELSE 0.0 END AS cost_per_mile,
    CASE WHEN trip_duration_min > 0 THEN fare_amount / trip_duration_min ELSE 0.0 END AS cost_per_minute,
    fare_amount + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) AS total_amount_with_tip,
    CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount * 100 ELSE 0.0 END AS tip_percentage
  FROM {prefix}durations
),
{prefix}metrics AS (
  SELECT * FROM {prefix}uncapped WHERE speed_mph < 100 AND trip_duration_min < 300
),
{prefix}enriched AS (
  SELECT m.*,
    pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
    dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone
  FROM {prefix}metrics m
  LEFT JOIN taxi_zones pz ON m.pickup_location_id = pz.LocationID
  LEFT JOIN taxi_zones dz ON m.dropoff_location_id = dz.LocationID
)
