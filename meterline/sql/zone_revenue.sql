SELECT pickup_borough, pickup_zone, dropoff_borough, dropoff_zone,
  count(*) AS trip_count,
  sum(total_amount_with_tip) AS total_revenue,
  avg(trip_distance) AS avg_distance,
  avg(trip_duration_min) AS avg_duration,
  avg(tip_percentage) AS avg_tip_pct
FROM enriched
GROUP BY pickup_borough, pickup_zone, dropoff_borough, dropoff_zone
HAVING count(*) >= 100
ORDER BY total_revenue DESC, pickup_borough NULLS FIRST, pickup_zone NULLS FIRST,
  dropoff_borough NULLS FIRST, dropoff_zone NULLS FIRST
