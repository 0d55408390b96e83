WITH by_day AS (
  SELECT CAST(d AS DATE) AS service_date, greatest(pickup_ts, d) AS s, least(dropoff_ts, d + INTERVAL 1 DAY) AS e
  FROM (
    SELECT *, unnest(generate_series(
      date_trunc('day', pickup_ts)::TIMESTAMP, dropoff_ts - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d
    FROM (SELECT DISTINCT * FROM metrics) x
  ) y
),
levels AS (
  SELECT m.service_date, m.s AS moment, count(*) AS n
  FROM (SELECT DISTINCT service_date, s FROM by_day) m
  JOIN by_day t ON t.service_date = m.service_date AND t.s <= m.s AND t.e > m.s
  GROUP BY ALL
),
peaks AS (
  SELECT service_date, n AS peak_trips, min(moment) AS peak_at
  FROM levels GROUP BY service_date, n
  QUALIFY n = max(n) OVER (PARTITION BY service_date)
)
SELECT service_date, peak_trips, peak_at,
  (SELECT sum(epoch_us(e) - epoch_us(s)) / 86400e6 FROM by_day b WHERE b.service_date = p.service_date) AS avg_trips
FROM peaks p
