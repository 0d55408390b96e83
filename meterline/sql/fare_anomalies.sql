WITH medians AS (
  SELECT pickup_location_id, dropoff_location_id, quantile_disc(cost_per_mile, 0.5) AS route_median
  FROM enriched GROUP BY ALL HAVING count(*) >= 20
)
SELECT e.vendor_id, e.pickup_ts, e.dropoff_ts, e.pickup_location_id, e.dropoff_location_id,
  e.trip_distance, e.fare_amount, e.cost_per_mile, m.route_median
FROM enriched e JOIN medians m USING (pickup_location_id, dropoff_location_id)
WHERE e.cost_per_mile > 3 * m.route_median
