WITH RECURSIVE pairs AS (
  SELECT least(pickup_location_id, dropoff_location_id) AS a, greatest(pickup_location_id, dropoff_location_id) AS b,
    count(*) AS w
  FROM enriched WHERE pickup_location_id <> dropoff_location_id
  GROUP BY 1, 2
),
links AS (
  SELECT a AS u, b AS v FROM pairs WHERE w >= 50
  UNION ALL
  SELECT b, a FROM pairs WHERE w >= 50
),
nodes AS (
  SELECT pickup_location_id AS id FROM enriched UNION SELECT dropoff_location_id FROM enriched
),
reach(node, other) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT r.node, l.v FROM reach r JOIN links l ON r.other = l.u
)
SELECT node AS location_id, min(other) AS component_id FROM reach GROUP BY node
