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
),
t AS (SELECT * FROM (SELECT *, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS file_month FROM yellow_trips WHERE source_file IN (SELECT file_name FROM avail WHERE category = 'yellow' AND file_month BETWEEN '2025-01' AND '2025-01')) a UNION ALL SELECT * FROM (SELECT *, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS file_month FROM yellow_trips WHERE source_file IN (SELECT file_name FROM avail WHERE category = 'yellow' AND file_month BETWEEN '2025-01' AND '2025-01')) b
      UNION ALL SELECT * FROM (SELECT *, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS file_month FROM yellow_trips WHERE source_file IN (SELECT file_name FROM avail WHERE category = 'yellow' AND file_month BETWEEN '2025-02' AND '2025-02')) c)
SELECT source_file, CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(CAST(round(fare_amount * 100) AS BIGINT)) AS BIGINT) AS fare_cents FROM t GROUP BY source_file
