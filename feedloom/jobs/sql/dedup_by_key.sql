WITH latest AS (
  SELECT * FROM (
    SELECT split_part(url, '?', 1) AS object_url, status_code,
           row_number() OVER (PARTITION BY split_part(url, '?', 1) ORDER BY probed_at DESC, status_code ASC) AS rn
    FROM tripdata_listing) WHERE rn = 1
), avail AS (
  SELECT regexp_extract(object_url, '[^/]*$') AS file_name FROM latest
  WHERE status_code BETWEEN 200 AND 299
    AND object_url = 'https://trip-records.example.org/trip-data/' || regexp_extract(object_url, '[^/]*$')
    AND regexp_extract(object_url, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) BETWEEN '2024-10' AND '2025-03'
), rows AS (
  SELECT 'yellow' AS category, VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         source_file, file_row, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS file_month, fare_amount, total_amount
  FROM yellow_trips
  UNION ALL
  SELECT 'green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
         source_file, file_row, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1), fare_amount, total_amount
  FROM green_trips
)
SELECT category, vendor_id, pickup_datetime, dropoff_datetime, source_file, file_row, fare_amount, total_amount
FROM (SELECT *, row_number() OVER (PARTITION BY category, vendor_id, pickup_datetime, dropoff_datetime ORDER BY file_month DESC, file_row DESC) AS rn
      FROM rows WHERE source_file IN (SELECT file_name FROM avail))
WHERE rn = 1
