SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
  count(*) AS trip_count, sum(fare_amount) AS total_fare, avg(fare_amount) AS avg_fare,
  avg(tip_percentage) AS avg_tip_pct, avg(speed_mph) AS avg_speed_mph
FROM (SELECT *, date_trunc('hour', pickup_ts) AS window_start FROM feed_enriched) t
WHERE received_at <= window_start + INTERVAL 3 HOUR
GROUP BY window_start
