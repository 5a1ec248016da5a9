WITH rows AS (
  SELECT 'yellow' AS category, VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         source_file, file_row, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS file_month, fare_amount, total_amount
  FROM yellow_trips
  UNION ALL
  SELECT 'green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
         source_file, file_row, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1), fare_amount, total_amount
  FROM green_trips
)
SELECT category, vendor_id, pickup_datetime, dropoff_datetime, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT source_file) AS INTEGER) AS n_files, min(file_month) AS first_file_month, max(file_month) AS last_file_month,
       CAST(count(DISTINCT fare_amount) AS INTEGER) AS n_distinct_fares
FROM rows GROUP BY category, vendor_id, pickup_datetime, dropoff_datetime HAVING count(*) > 1
