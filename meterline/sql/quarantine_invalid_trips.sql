SELECT * EXCLUDE (_dur_s, _min, _speed) FROM (
  SELECT *,
    CASE
      WHEN pickup_ts IS NULL OR dropoff_ts IS NULL OR trip_distance IS NULL OR isnan(trip_distance)
        OR fare_amount IS NULL OR isnan(fare_amount)
        OR pickup_location_id IS NULL OR dropoff_location_id IS NULL THEN 'missing_field'
      WHEN NOT (trip_distance > 0 AND trip_distance < 200) THEN 'distance_range'
      WHEN NOT (fare_amount > 0 AND fare_amount < 1000) THEN 'fare_range'
      WHEN passenger_count IS NULL OR NOT (passenger_count > 0 AND passenger_count <= 6) THEN 'passenger_range'
      WHEN NOT (_dur_s > 0) THEN 'non_positive_duration'
      WHEN NOT (_speed < 100) THEN 'speed_cap'
      WHEN NOT (_min < 300) THEN 'duration_cap'
    END AS reason
  FROM (
    SELECT *, _dur_s / 60.0 AS _min,
      CASE WHEN _dur_s / 60.0 > 0 THEN trip_distance / ((_dur_s / 60.0) / 60) ELSE 0.0 END AS _speed
    FROM secs
  ) s
) r
WHERE reason IS NOT NULL
