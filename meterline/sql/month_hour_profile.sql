SELECT pickup_hour, count(*) AS trip_count
FROM enriched
WHERE pickup_month = 1
GROUP BY pickup_hour
ORDER BY pickup_hour
