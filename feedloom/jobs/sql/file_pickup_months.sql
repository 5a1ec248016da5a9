SELECT 'yellow' AS category, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS file_month,
       strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, CAST(count(*) AS BIGINT) AS n_rows
FROM yellow_trips GROUP BY 2, 3
UNION ALL
SELECT 'green' AS category, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS file_month,
       strftime(lpep_pickup_datetime, '%Y-%m') AS pickup_month, CAST(count(*) AS BIGINT) AS n_rows
FROM green_trips GROUP BY 2, 3
UNION ALL
SELECT 'fhv' AS category, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS file_month,
       strftime(pickup_datetime, '%Y-%m') AS pickup_month, CAST(count(*) AS BIGINT) AS n_rows
FROM fhv_trips GROUP BY 2, 3
UNION ALL
SELECT 'fhvhv' AS category, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS file_month,
       strftime(pickup_datetime, '%Y-%m') AS pickup_month, CAST(count(*) AS BIGINT) AS n_rows
FROM fhvhv_trips GROUP BY 2, 3
