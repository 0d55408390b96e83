SELECT pickup_location_id, dropoff_location_id, count(*) AS trip_count,
  avg(fare_amount) AS avg_fare, avg(trip_duration_min) AS avg_duration_min,
  sum(total_amount_with_tip) AS total_revenue
FROM enriched GROUP BY pickup_location_id, dropoff_location_id
