SELECT pickup_borough, time_of_day, is_weekend, payment_type,
  count(*) AS trip_count,
  avg(fare_amount) AS avg_fare,
  avg(tip_percentage) AS avg_tip_pct,
  avg(trip_distance) AS avg_distance,
  quantile_disc(fare_amount, 0.5) AS median_fare,
  quantile_disc(tip_percentage, 0.5) AS median_tip_pct
FROM enriched
GROUP BY pickup_borough, time_of_day, is_weekend, payment_type
HAVING count(*) >= 50
ORDER BY pickup_borough NULLS FIRST, time_of_day, is_weekend, payment_type
