SELECT vendor_id, pickup_date,
  CASE WHEN received_at <= pickup_date + INTERVAL 26 HOUR THEN pickup_date ELSE CAST(received_at AS DATE) END AS posted_on,
  count(*) AS trip_count, sum(fare_amount) AS fare_total, sum(coalesce(tip_amount, 0)) AS tip_total,
  sum(total_amount_with_tip) AS revenue
FROM feed_enriched
GROUP BY ALL
