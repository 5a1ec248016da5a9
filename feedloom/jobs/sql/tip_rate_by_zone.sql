SELECT PULocationID AS pu_location_id, CAST(count(*) AS BIGINT) AS n_trips, sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM (SELECT * EXCLUDE (rn, fm) FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime ORDER BY fm DESC, file_row DESC) AS rn
    FROM (SELECT *, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS fm FROM yellow_trips)) WHERE rn = 1) y WHERE payment_type = 1 AND fare_amount > 0 GROUP BY 1 HAVING count(*) >= 30
