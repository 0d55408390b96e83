SELECT pickup_location_id, pickup_date, day_revenue,
  sum(day_revenue) OVER w AS revenue_28d,
  CAST(sum(n) OVER w AS BIGINT) AS trip_count_28d
FROM (
  SELECT pickup_location_id, pickup_date, sum(fare_amount) AS day_revenue, count(*) AS n
  FROM enriched GROUP BY pickup_location_id, pickup_date
) d
WINDOW w AS (PARTITION BY pickup_location_id ORDER BY pickup_date
             RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW)
