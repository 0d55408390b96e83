SELECT feed_offset, msg_id, received_at, vendor_id, pickup_ts, dropoff_ts, passenger_count,
  trip_distance, ratecode_id, store_and_fwd_flag, pickup_location_id, dropoff_location_id,
  payment_type, fare_amount, tip_amount, tolls_amount, total_amount,
  (epoch_us(received_at) - epoch_us(dropoff_ts)) / 1e6 AS lateness_seconds
FROM feed_trips
WHERE epoch_us(received_at) - epoch_us(dropoff_ts) > CAST(7200000000 AS BIGINT)
