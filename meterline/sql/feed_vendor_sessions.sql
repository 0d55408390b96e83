WITH gaps AS (
  SELECT CAST(VendorID AS BIGINT) AS vendor_id, received_at,
    CASE WHEN lag(received_at) OVER (PARTITION BY VendorID ORDER BY received_at) IS NULL
           OR received_at - lag(received_at) OVER (PARTITION BY VendorID ORDER BY received_at) >= INTERVAL 10 MINUTE
         THEN 1 ELSE 0 END AS starts
  FROM trip_feed
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY vendor_id ORDER BY received_at
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM gaps
)
SELECT vendor_id, min(received_at) AS session_start,
  max(received_at) + INTERVAL 10 MINUTE AS session_end, count(*) AS message_count
FROM numbered GROUP BY vendor_id, session_no
