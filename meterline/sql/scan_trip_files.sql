SELECT * FROM trips
UNION ALL
SELECT * FROM legacy_trips
