WITH latest AS (
  SELECT * FROM (
    SELECT split_part(url, '?', 1) AS object_url, status_code,
           row_number() OVER (PARTITION BY split_part(url, '?', 1) ORDER BY probed_at DESC, status_code ASC) AS rn
    FROM tripdata_listing) WHERE rn = 1
), avail AS (
  SELECT regexp_extract(object_url, '[^/]*$') AS file_name,
         regexp_extract(object_url, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS file_month,
         regexp_extract(regexp_extract(object_url, '[^/]*$'), '^(.*)_tripdata_', 1) AS category
  FROM latest
  WHERE status_code BETWEEN 200 AND 299
    AND object_url = 'https://trip-records.example.org/trip-data/' || regexp_extract(object_url, '[^/]*$')
)
SELECT 'nyc.yellow' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime ORDER BY file_month DESC, file_row DESC) AS rn
        FROM (SELECT *, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS file_month FROM yellow_trips WHERE source_file IN (SELECT file_name FROM avail WHERE category = 'yellow' AND file_month BETWEEN '2024-10' AND '2025-03'))) WHERE rn = 1) t
UNION ALL
SELECT 'nyc.green' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, lpep_pickup_datetime, lpep_dropoff_datetime ORDER BY file_month DESC, file_row DESC) AS rn
        FROM (SELECT *, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS file_month FROM green_trips WHERE source_file IN (SELECT file_name FROM avail WHERE category = 'green' AND file_month BETWEEN '2024-10' AND '2025-03'))) WHERE rn = 1) t
UNION ALL
SELECT 'nyc.fhv' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT *, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS file_month FROM fhv_trips WHERE source_file IN (SELECT file_name FROM avail WHERE category = 'fhv' AND file_month BETWEEN '2024-10' AND '2025-03')) t
UNION ALL
SELECT 'nyc.fhvhv' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT *, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS file_month FROM fhvhv_trips WHERE source_file IN (SELECT file_name FROM avail WHERE category = 'fhvhv' AND file_month BETWEEN '2024-10' AND '2025-03')) t
