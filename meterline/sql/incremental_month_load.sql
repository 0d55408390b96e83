SELECT * FROM enriched WHERE pickup_date BETWEEN DATE '2023-01-01' AND DATE '2023-06-30'
