SELECT pickup_borough, pickup_zone, dropoff_borough, dropoff_zone, route_rank, trip_count, total_revenue
FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY pickup_borough ORDER BY trip_count DESC) AS INTEGER) AS route_rank
  FROM (
    SELECT pickup_borough, pickup_zone, dropoff_borough, dropoff_zone,
      count(*) AS trip_count, sum(total_amount_with_tip) AS total_revenue
    FROM enriched WHERE pickup_borough IS NOT NULL
    GROUP BY ALL
  ) r
) ranked
WHERE route_rank <= 10
