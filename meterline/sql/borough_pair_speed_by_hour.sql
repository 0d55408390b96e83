SELECT pickup_borough, dropoff_borough, pickup_hour, count(*) AS trip_count,
  avg(speed_mph) AS avg_speed_mph, avg(cost_per_mile) AS avg_cost_per_mile
FROM enriched GROUP BY pickup_borough, dropoff_borough, pickup_hour
