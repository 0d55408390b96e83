SELECT CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trip_count,
  count(*) FILTER (WHERE CAST(pickup_ts AS DATE) < DATE '2023-01-01') AS late_arrivals
FROM trips
WHERE CAST(pickup_ts AS DATE) < DATE '2023-01-01' OR CAST(pickup_ts AS DATE) > DATE '2023-06-30'
GROUP BY 1
