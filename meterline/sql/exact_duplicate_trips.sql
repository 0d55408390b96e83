SELECT *, count(*) AS copies FROM trips GROUP BY ALL HAVING count(*) >= 2
