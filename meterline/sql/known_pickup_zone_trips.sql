SELECT t.*, z.LocationID AS location_id, z.Borough AS borough, z.Zone AS zone, z.service_zone
FROM trips t JOIN taxi_zones z ON t.pickup_location_id = z.LocationID
