SELECT pickup_date, vendor_id, n AS trip_count, n / sum(n) OVER (PARTITION BY pickup_date) AS share
FROM (SELECT pickup_date, vendor_id, count(*) AS n FROM enriched GROUP BY ALL) v
