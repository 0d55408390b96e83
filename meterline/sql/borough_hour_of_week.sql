SELECT pickup_borough, pickup_day_of_week, pickup_hour, count(*) AS trip_count,
  avg(speed_mph) AS avg_speed_mph, avg(trip_duration_min) AS avg_duration_min
FROM enriched GROUP BY pickup_borough, pickup_day_of_week, pickup_hour
