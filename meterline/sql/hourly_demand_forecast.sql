WITH daily AS (SELECT pickup_date, count(*) AS n FROM enriched GROUP BY pickup_date),
period AS (
  SELECT min(pickup_date) AS first_day, max(pickup_date) AS last_day
  FROM daily WHERE n >= (SELECT median(n) FROM daily) / 2
),
counts AS (
  SELECT pickup_borough, pickup_date, pickup_hour, count(*) AS n
  FROM enriched, period WHERE pickup_date BETWEEN first_day AND last_day
  GROUP BY pickup_borough, pickup_date, pickup_hour
),
slots AS (
  SELECT pickup_borough, CAST(first_day + CAST(d AS INTEGER) AS DATE) AS forecast_date, h AS pickup_hour, last_day
  FROM (SELECT DISTINCT pickup_borough FROM counts), period, range(7, 4000) AS r(d), range(0, 24) AS s(h)
  WHERE first_day + CAST(d AS INTEGER) <= last_day + 1
)
SELECT s.pickup_borough, s.forecast_date, CAST(s.pickup_hour AS INTEGER) AS pickup_hour,
  coalesce(sum(c.n) FILTER (WHERE c.pickup_date < s.forecast_date), 0) / 7.0 AS forecast_trips,
  CASE WHEN s.forecast_date <= s.last_day
    THEN CAST(coalesce(sum(c.n) FILTER (WHERE c.pickup_date = s.forecast_date), 0) AS BIGINT) END AS actual_trips
FROM slots s
LEFT JOIN counts c
  ON s.pickup_borough IS NOT DISTINCT FROM c.pickup_borough
 AND c.pickup_hour = s.pickup_hour AND c.pickup_date BETWEEN s.forecast_date - 7 AND s.forecast_date
GROUP BY s.pickup_borough, s.forecast_date, s.pickup_hour, s.last_day
