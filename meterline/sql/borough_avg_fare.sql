SELECT pickup_borough, avg(fare_amount) AS avg_fare
FROM enriched
GROUP BY pickup_borough
ORDER BY pickup_borough NULLS FIRST
