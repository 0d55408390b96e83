SELECT pickup_hour, is_weekend, count(*) AS trip_count,
  (count(*) FILTER (WHERE tip_amount > 0)) / count(*) AS tipped_share,
  avg(tip_percentage) AS avg_tip_pct,
  avg(tip_amount) AS avg_tip_amount
FROM enriched WHERE payment_type = 1
GROUP BY pickup_hour, is_weekend
