SELECT Zone AS zone, count(*) AS id_count,
  list_sort(list(LocationID)) AS ids,
  list_sort(list(DISTINCT Borough)) AS boroughs
FROM taxi_zones WHERE Zone IS NOT NULL
GROUP BY Zone HAVING count(*) >= 2
