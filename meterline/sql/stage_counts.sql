SELECT
  (SELECT count(*) FROM trips) AS raw_trips,
  (SELECT count(*) FROM cleaned) AS cleaned_trips,
  (SELECT count(*) FROM trips) - (SELECT count(*) FROM cleaned) AS removed_by_cleaning,
  (SELECT count(*) FROM uncapped WHERE speed_mph >= 100) AS removed_by_speed_cap,
  (SELECT count(*) FROM uncapped WHERE speed_mph < 100 AND trip_duration_min >= 300) AS removed_by_duration_cap,
  (SELECT count(*) FROM taxi_zones) AS zone_rows,
  (SELECT count(*) FROM enriched) AS enriched_trips
