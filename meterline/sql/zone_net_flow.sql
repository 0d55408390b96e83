SELECT location_id, flow_date, sum(p) AS pickups, sum(d) AS dropoffs, sum(d) - sum(p) AS net_inflow
FROM (
  SELECT pickup_location_id AS location_id, CAST(pickup_ts AS DATE) AS flow_date, 1 AS p, 0 AS d FROM enriched
  UNION ALL
  SELECT dropoff_location_id, CAST(dropoff_ts AS DATE), 0, 1 FROM enriched
) e
GROUP BY location_id, flow_date
