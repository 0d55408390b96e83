SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, pickup_location_id, count(*) AS trip_count
FROM (
  SELECT e.pickup_location_id, e.received_at,
    time_bucket(INTERVAL 15 MINUTE, e.pickup_ts) - INTERVAL (15 * k) MINUTE AS window_start
  FROM feed_enriched e, range(0, 4) AS r(k)
) w
WHERE received_at <= window_start + INTERVAL 3 HOUR
GROUP BY window_start, pickup_location_id
