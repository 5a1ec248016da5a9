SELECT CAST(row_number() OVER (ORDER BY n_trips DESC, pu_location_id, do_location_id) AS INTEGER) AS rank, pu_location_id, do_location_id, n_trips
FROM (SELECT PULocationID AS pu_location_id, DOLocationID AS do_location_id, CAST(count(*) AS BIGINT) AS n_trips FROM (SELECT * EXCLUDE (rn, fm) FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime ORDER BY fm DESC, file_row DESC) AS rn
    FROM (SELECT *, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS fm FROM yellow_trips)) WHERE rn = 1) y GROUP BY 1, 2)
ORDER BY n_trips DESC, pu_location_id, do_location_id LIMIT 20
