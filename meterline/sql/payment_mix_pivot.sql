SELECT pickup_borough,
  count(*) FILTER (WHERE payment_type = 1) AS card_trips,
  count(*) FILTER (WHERE payment_type = 2) AS cash_trips,
  count(*) FILTER (WHERE payment_type = 3) AS no_charge_trips,
  count(*) FILTER (WHERE payment_type = 4) AS dispute_trips,
  count(*) FILTER (WHERE payment_type IS NULL OR payment_type NOT IN (1, 2, 3, 4)) AS other_trips,
  (count(*) FILTER (WHERE payment_type = 1)) / count(*) AS card_share
FROM enriched GROUP BY pickup_borough
