SELECT msg_id, received_at, vendor_id, pickup_ts, dropoff_ts, passenger_count, trip_distance,
  ratecode_id, store_and_fwd_flag, pickup_location_id, dropoff_location_id, payment_type,
  fare_amount, tip_amount, tolls_amount, total_amount,
  pickup_date, pickup_hour, pickup_day_of_week, pickup_month, pickup_year, is_weekend, time_of_day,
  trip_duration_min, speed_mph, cost_per_mile, cost_per_minute, total_amount_with_tip, tip_percentage,
  pickup_borough, pickup_zone, dropoff_borough, dropoff_zone
FROM feed_enriched
