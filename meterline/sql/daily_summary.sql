SELECT *,
  avg(total_revenue) OVER w AS rolling_7d_avg_revenue,
  avg(trip_count) OVER w AS rolling_7d_avg_trips
FROM (
  SELECT pickup_date, is_weekend,
    count(*) AS trip_count,
    sum(fare_amount) AS total_revenue,
    avg(fare_amount) AS avg_fare,
    avg(trip_distance) AS avg_distance,
    avg(trip_duration_min) AS avg_duration,
    avg(tip_percentage) AS avg_tip_pct,
    count(DISTINCT pickup_location_id) AS unique_pickup_zones
  FROM enriched
  GROUP BY pickup_date, is_weekend
) d
WINDOW w AS (ORDER BY pickup_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
ORDER BY pickup_date
