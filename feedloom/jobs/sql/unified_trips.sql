WITH trips AS (
  SELECT 'yellow' AS category, source_file, file_row, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         CAST(PULocationID AS DOUBLE) AS pu, CAST(DOLocationID AS DOUBLE) AS dz, trip_distance AS trip_miles, fare_amount, tip_amount
  FROM (SELECT * EXCLUDE (rn, fm) FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime ORDER BY fm DESC, file_row DESC) AS rn
    FROM (SELECT *, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS fm FROM yellow_trips)) WHERE rn = 1)
  UNION ALL
  SELECT 'green', source_file, file_row, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance, fare_amount, tip_amount
  FROM (SELECT * EXCLUDE (rn, fm) FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, lpep_pickup_datetime, lpep_dropoff_datetime ORDER BY fm DESC, file_row DESC) AS rn
    FROM (SELECT *, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS fm FROM green_trips)) WHERE rn = 1)
  UNION ALL
  SELECT 'fhv', source_file, file_row, pickup_datetime, dropOff_datetime, PUlocationID, DOlocationID, NULL, NULL, NULL FROM fhv_trips
  UNION ALL
  SELECT 'fhvhv', source_file, file_row, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, trip_miles, base_passenger_fare, tips FROM fhvhv_trips
),
ids AS (
  SELECT *, CASE WHEN isfinite(pu) AND pu = floor(pu) THEN CAST(pu AS BIGINT) END AS pickup_zone_id,
         CASE WHEN isfinite(dz) AND dz = floor(dz) THEN CAST(dz AS BIGINT) END AS dropoff_zone_id
  FROM trips
),
zones AS (
  SELECT LocationID, lower(regexp_replace(nfc_normalize(Borough), '^\s+|\s+$', '', 'g')) AS borough,
         lower(regexp_replace(nfc_normalize(Zone), '^\s+|\s+$', '', 'g')) AS zone
  FROM taxi_zones
)
SELECT category, source_file, file_row, pickup_datetime, dropoff_datetime, pickup_zone_id, p.borough AS pickup_borough, p.zone AS pickup_zone,
       dropoff_zone_id, d.borough AS dropoff_borough, d.zone AS dropoff_zone, trip_miles, fare_amount, tip_amount
FROM ids LEFT JOIN zones p ON p.LocationID = pickup_zone_id LEFT JOIN zones d ON d.LocationID = dropoff_zone_id
