WITH weekly AS (
  SELECT pickup_borough,
    CAST(pickup_date - CAST((dayofweek(pickup_date) + 6) % 7 AS INTEGER) AS DATE) AS week_start,
    count(*) AS trip_count, sum(fare_amount) AS revenue
  FROM enriched GROUP BY ALL
)
SELECT w.pickup_borough, w.week_start, w.trip_count, w.revenue,
  p.revenue AS prev_week_revenue,
  CASE WHEN p.revenue IS NOT NULL AND p.revenue <> 0
       THEN (w.revenue - p.revenue) / p.revenue * 100 END AS change_pct
FROM weekly w
LEFT JOIN weekly p
  ON w.pickup_borough IS NOT DISTINCT FROM p.pickup_borough
 AND p.week_start = CAST(w.week_start - 7 AS DATE)
