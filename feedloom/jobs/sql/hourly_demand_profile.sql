WITH trips AS (
  SELECT 'yellow' AS category, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, fare_amount AS fare, trip_distance AS distance,
         CAST(PULocationID AS DOUBLE) AS pu_zone FROM (SELECT * EXCLUDE (rn, fm) FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime ORDER BY fm DESC, file_row DESC) AS rn
    FROM (SELECT *, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS fm FROM yellow_trips)) WHERE rn = 1) y
  UNION ALL
  SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, fare_amount, trip_distance, CAST(PULocationID AS DOUBLE) FROM (SELECT * EXCLUDE (rn, fm) FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, lpep_pickup_datetime, lpep_dropoff_datetime ORDER BY fm DESC, file_row DESC) AS rn
    FROM (SELECT *, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS fm FROM green_trips)) WHERE rn = 1) g
  UNION ALL
  SELECT 'fhv', pickup_datetime, dropOff_datetime, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), PUlocationID FROM fhv_trips
  UNION ALL
  SELECT 'fhvhv', pickup_datetime, dropoff_datetime, base_passenger_fare, trip_miles, CAST(PULocationID AS DOUBLE) FROM fhvhv_trips
)
SELECT category, CAST(isodow(pickup) AS INTEGER) AS weekday, CAST(hour(pickup) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n_trips
FROM trips GROUP BY 1, 2, 3
