SELECT 'trips_cleaned' AS table_name, (SELECT count(*) FROM job_enriched) AS row_count
UNION ALL SELECT 'hourly_stats', (SELECT count(*) FROM (SELECT DISTINCT pickup_date, pickup_hour FROM job_enriched))
UNION ALL SELECT 'zone_revenue', (SELECT count(*) FROM (
  SELECT 1 FROM job_enriched GROUP BY pickup_borough, pickup_zone, dropoff_borough, dropoff_zone HAVING count(*) >= 100))
UNION ALL SELECT 'daily_summary', (SELECT count(*) FROM (SELECT DISTINCT pickup_date FROM job_enriched))
UNION ALL SELECT 'driver_patterns', (SELECT count(*) FROM (
  SELECT 1 FROM job_enriched GROUP BY pickup_borough, time_of_day, is_weekend, payment_type HAVING count(*) >= 50))
