WITH a AS (SELECT LocationID FROM taxi_zones WHERE trim(service_zone) = 'Airport'),
t AS (SELECT 'yellow' AS category, tpep_pickup_datetime AS pickup, fare_amount AS fare, CAST(PULocationID AS DOUBLE) AS pu FROM (SELECT * EXCLUDE (rn, fm) FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime ORDER BY fm DESC, file_row DESC) AS rn
    FROM (SELECT *, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS fm FROM yellow_trips)) WHERE rn = 1) y
      UNION ALL SELECT 'fhvhv', pickup_datetime, base_passenger_fare, CAST(PULocationID AS DOUBLE) FROM fhvhv_trips)
SELECT t.category, strftime(t.pickup, '%Y-%m') AS pickup_month, a.LocationID AS location_id, CAST(count(*) AS BIGINT) AS n_trips, avg(t.fare) AS avg_fare
FROM t JOIN a ON CAST(a.LocationID AS DOUBLE) = t.pu GROUP BY 1, 2, 3
