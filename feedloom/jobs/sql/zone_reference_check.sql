SELECT category, side, zone_id, CAST(count(*) AS BIGINT) AS n_rows FROM (
SELECT 'yellow' AS category, 'pickup' AS side, CAST(PULocationID AS DOUBLE) AS zone_id FROM yellow_trips
UNION ALL
SELECT 'yellow', 'dropoff', CAST(DOLocationID AS DOUBLE) FROM yellow_trips
UNION ALL
SELECT 'green' AS category, 'pickup' AS side, CAST(PULocationID AS DOUBLE) AS zone_id FROM green_trips
UNION ALL
SELECT 'green', 'dropoff', CAST(DOLocationID AS DOUBLE) FROM green_trips
UNION ALL
SELECT 'fhv' AS category, 'pickup' AS side, CAST(PUlocationID AS DOUBLE) AS zone_id FROM fhv_trips
UNION ALL
SELECT 'fhv', 'dropoff', CAST(DOlocationID AS DOUBLE) FROM fhv_trips
UNION ALL
SELECT 'fhvhv' AS category, 'pickup' AS side, CAST(PULocationID AS DOUBLE) AS zone_id FROM fhvhv_trips
UNION ALL
SELECT 'fhvhv', 'dropoff', CAST(DOLocationID AS DOUBLE) FROM fhvhv_trips
) WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT CAST(LocationID AS DOUBLE) FROM taxi_zones WHERE LocationID IS NOT NULL)
GROUP BY 1, 2, 3
