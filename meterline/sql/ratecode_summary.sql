SELECT t.ratecode_id, count(*) AS trip_count, avg(t.fare_amount) AS avg_fare,
  (SELECT count(*) FROM metrics m WHERE m.ratecode_id IS NOT DISTINCT FROM t.ratecode_id) AS kept_trips
FROM trips t GROUP BY t.ratecode_id
