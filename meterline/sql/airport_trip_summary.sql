WITH airports AS (SELECT LocationID FROM taxi_zones WHERE service_zone = 'Airport'),
legs AS (
  SELECT pickup_location_id AS location_id, 'from' AS direction, fare_amount, total_amount_with_tip, trip_duration_min FROM enriched
  UNION ALL
  SELECT dropoff_location_id, 'to', fare_amount, total_amount_with_tip, trip_duration_min FROM enriched
)
SELECT location_id, direction, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
  avg(total_amount_with_tip) AS avg_total, avg(trip_duration_min) AS avg_duration_min
FROM legs WHERE location_id IN (SELECT LocationID FROM airports)
GROUP BY location_id, direction
