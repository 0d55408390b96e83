SELECT pickup_date, trip_count, revenue,
  avg(revenue) OVER (ORDER BY pickup_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d_revenue
FROM (
  SELECT CAST(c.d AS DATE) AS pickup_date,
    coalesce(t.n, 0) AS trip_count, coalesce(t.rev, 0.0) AS revenue
  FROM generate_series(DATE '2023-01-01', DATE '2023-06-30', INTERVAL 1 DAY) AS c(d)
  LEFT JOIN (
    SELECT pickup_date, count(*) AS n, sum(fare_amount) AS rev FROM enriched GROUP BY pickup_date
  ) t ON CAST(c.d AS DATE) = t.pickup_date
) filled
ORDER BY pickup_date
