SELECT pickup_location_id,
  CAST(arg_max(pickup_hour, n * 100 - pickup_hour) AS INTEGER) AS busiest_hour,
  max(n) AS trip_count,
  sum(n) AS zone_trips
FROM (
  SELECT pickup_location_id, pickup_hour, count(*) AS n FROM enriched GROUP BY ALL
) h
GROUP BY pickup_location_id
