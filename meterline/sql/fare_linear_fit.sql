WITH means AS (
  SELECT pickup_borough, count(*) AS n, avg(fare_amount) AS my, avg(trip_distance) AS m1, avg(trip_duration_min) AS m2
  FROM enriched WHERE pickup_borough IS NOT NULL GROUP BY pickup_borough
),
moments AS (
  SELECT m.pickup_borough, m.n, m.my, m.m1, m.m2,
    sum((e.trip_distance - m.m1) * (e.trip_distance - m.m1)) AS s11,
    sum((e.trip_duration_min - m.m2) * (e.trip_duration_min - m.m2)) AS s22,
    sum((e.trip_distance - m.m1) * (e.trip_duration_min - m.m2)) AS s12,
    sum((e.trip_distance - m.m1) * (e.fare_amount - m.my)) AS s1y,
    sum((e.trip_duration_min - m.m2) * (e.fare_amount - m.my)) AS s2y,
    sum((e.fare_amount - m.my) * (e.fare_amount - m.my)) AS syy
  FROM enriched e JOIN means m ON e.pickup_borough = m.pickup_borough
  GROUP BY m.pickup_borough, m.n, m.my, m.m1, m.m2
),
solved AS (
  SELECT *, (s1y * s22 - s2y * s12) / (s11 * s22 - s12 * s12) AS b1,
            (s2y * s11 - s1y * s12) / (s11 * s22 - s12 * s12) AS b2
  FROM moments
  WHERE n >= 3 AND s11 * s22 > 0 AND s11 * s22 - s12 * s12 > 1e-12 * s11 * s22
)
SELECT pickup_borough, n, my - b1 * m1 - b2 * m2 AS intercept, b1 AS per_mile, b2 AS per_minute,
  CASE WHEN syy > 0 THEN 1 - (syy - b1 * s1y - b2 * s2y) / syy END AS r2
FROM solved
