SELECT pickup_borough, time_of_day, payment_type,
  CAST(grouping(pickup_borough, time_of_day, payment_type) AS INTEGER) AS rollup_mask,
  count(*) AS trip_count, sum(total_amount_with_tip) AS revenue
FROM enriched
GROUP BY CUBE (pickup_borough, time_of_day, payment_type)
