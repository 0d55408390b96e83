SELECT role, location_id, count(*) AS trip_count FROM (
  SELECT 'pickup' AS role, pickup_location_id AS location_id FROM trips
  UNION ALL
  SELECT 'dropoff', dropoff_location_id FROM trips
) r
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY role, location_id
