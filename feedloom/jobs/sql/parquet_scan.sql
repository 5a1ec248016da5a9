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
)
SELECT * EXCLUDE (source_file, file_row) REPLACE (CAST(VendorID AS BIGINT) AS VendorID, CAST(passenger_count AS DOUBLE) AS passenger_count, CAST(RatecodeID AS DOUBLE) AS RatecodeID), 'https://trip-records.example.org/trip-data/' || source_file AS filename
FROM yellow_trips WHERE source_file IN (SELECT file_name FROM avail)
