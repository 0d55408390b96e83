SELECT pickup_date, pickup_hour, time_of_day,
  count(*) AS trip_count,
  sum(fare_amount) AS total_revenue,
  avg(fare_amount) AS avg_fare,
  avg(trip_distance) AS avg_distance,
  avg(trip_duration_min) AS avg_duration_min,
  avg(tip_percentage) AS avg_tip_pct,
  avg(speed_mph) AS avg_speed_mph,
  CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
  sum(fare_amount) / count(*) AS revenue_per_trip
FROM enriched
GROUP BY pickup_date, pickup_hour, time_of_day
ORDER BY pickup_date, pickup_hour
