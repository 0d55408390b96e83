WITH flagged AS (
  SELECT *,
    CAST(date_trunc('month', pickup_ts) AS DATE) AS month_start,
    (pickup_ts IS NULL OR dropoff_ts IS NULL OR trip_distance IS NULL OR isnan(trip_distance)
      OR fare_amount IS NULL OR isnan(fare_amount)
      OR pickup_location_id IS NULL OR dropoff_location_id IS NULL) AS f_missing,
    coalesce(NOT (trip_distance > 0 AND trip_distance < 200), true) AS f_distance,
    coalesce(NOT (fare_amount > 0 AND fare_amount < 1000), true) AS f_fare,
    coalesce(NOT (passenger_count > 0 AND passenger_count <= 6), true) AS f_passengers,
    coalesce(NOT (_dur_s > 0), true) AS f_duration
  FROM legacy_secs
),
kept AS (
  SELECT CAST(date_trunc('month', pickup_ts) AS DATE) AS month_start, count(*) AS kept_rows
  FROM legacy_metrics GROUP BY 1
),
dups AS (
  SELECT month_start, count(*) AS distinct_rows FROM (
    SELECT DISTINCT CAST(date_trunc('month', pickup_ts) AS DATE) AS month_start, * FROM legacy_trips
  ) x GROUP BY 1
)
SELECT f.month_start, count(*) AS trip_rows,
  count(*) FILTER (WHERE passenger_count IS NULL) AS null_passenger_count,
  count(*) FILTER (WHERE tip_amount IS NULL) AS null_tip,
  count(*) FILTER (WHERE f_missing) AS failed_missing,
  count(*) FILTER (WHERE f_distance) AS failed_distance,
  count(*) FILTER (WHERE f_fare) AS failed_fare,
  count(*) FILTER (WHERE f_passengers) AS failed_passengers,
  count(*) FILTER (WHERE f_duration) AS failed_duration,
  coalesce(any_value(k.kept_rows), 0) AS kept_rows,
  count(*) - any_value(d.distinct_rows) AS duplicate_rows
FROM flagged f
LEFT JOIN kept k ON f.month_start IS NOT DISTINCT FROM k.month_start
LEFT JOIN dups d ON f.month_start IS NOT DISTINCT FROM d.month_start
GROUP BY f.month_start
