SELECT 'borough' AS level, pickup_year, pickup_month, pickup_borough,
  count(*) AS trip_count, sum(total_amount_with_tip) AS revenue
FROM enriched GROUP BY pickup_year, pickup_month, pickup_borough
UNION ALL
SELECT 'month', pickup_year, pickup_month, NULL, count(*), sum(total_amount_with_tip)
FROM enriched GROUP BY pickup_year, pickup_month
UNION ALL
SELECT 'all', NULL, NULL, NULL, count(*), sum(total_amount_with_tip) FROM enriched
