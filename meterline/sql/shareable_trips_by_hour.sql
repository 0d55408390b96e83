WITH once AS MATERIALIZED (
  SELECT *, row_number() OVER () AS id FROM (SELECT DISTINCT * FROM enriched) x
),
known AS (
  SELECT * FROM once WHERE pickup_borough <> 'Unknown' AND dropoff_borough <> 'Unknown'
),
sharing AS (
  SELECT DISTINCT a.id
  FROM known a JOIN known b
    ON a.pickup_location_id = b.pickup_location_id AND a.dropoff_borough = b.dropoff_borough AND a.id <> b.id
    AND b.pickup_ts BETWEEN a.pickup_ts - INTERVAL 5 MINUTE AND a.pickup_ts + INTERVAL 5 MINUTE
    AND a.passenger_count + b.passenger_count <= 6
)
SELECT pickup_borough, pickup_hour, count(*) AS trip_count, count(s.id) AS shareable_trips,
  count(s.id) / count(*) AS shareable_share
FROM once LEFT JOIN sharing s USING (id)
GROUP BY pickup_borough, pickup_hour
