SELECT LocationID AS location_id, Borough AS borough, Zone AS zone, service_zone
FROM taxi_zones
WHERE LocationID NOT IN (SELECT PULocationID FROM taxi_trips WHERE PULocationID IS NOT NULL)
