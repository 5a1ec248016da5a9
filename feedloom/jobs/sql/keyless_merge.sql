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
SELECT source_file, CAST(2 * count(*) AS BIGINT) AS n_rows, 'append' AS disposition_used FROM (SELECT *, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS file_month FROM fhv_trips WHERE source_file IN (SELECT file_name FROM avail WHERE category = 'fhv' AND file_month BETWEEN '2024-10' AND '2025-03')) t GROUP BY source_file
