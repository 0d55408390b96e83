SELECT vendor_id, CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trip_count,
  count(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS held_trips,
  count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS unknown_flag,
  (count(*) FILTER (WHERE store_and_fwd_flag = 'Y')) / count(*) AS held_share
FROM trips GROUP BY ALL
