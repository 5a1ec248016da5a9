SELECT pickup_month, payment_type, n_trips, n_trips / sum(n_trips) OVER (PARTITION BY pickup_month) AS share
FROM (SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, payment_type, CAST(count(*) AS BIGINT) AS n_trips FROM (SELECT * EXCLUDE (rn, fm) FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime ORDER BY fm DESC, file_row DESC) AS rn
    FROM (SELECT *, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS fm FROM yellow_trips)) WHERE rn = 1) y GROUP BY 1, 2)
