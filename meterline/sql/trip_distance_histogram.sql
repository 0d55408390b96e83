SELECT time_of_day, band, n AS trip_count, n / sum(n) OVER (PARTITION BY time_of_day) AS share
FROM (
  SELECT time_of_day,
    CASE WHEN trip_distance >= 0 AND trip_distance < 1 THEN '0-1'
         WHEN trip_distance >= 1 AND trip_distance < 2 THEN '1-2'
         WHEN trip_distance >= 2 AND trip_distance < 5 THEN '2-5'
         WHEN trip_distance >= 5 AND trip_distance < 10 THEN '5-10'
         WHEN trip_distance >= 10 AND trip_distance < 20 THEN '10-20'
         WHEN trip_distance >= 20 THEN '20+' END AS band,
    count(*) AS n
  FROM enriched GROUP BY ALL
) b
