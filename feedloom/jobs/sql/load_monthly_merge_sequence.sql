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
steps AS (SELECT * FROM (VALUES (1, '2024-10'), (2, '2024-11'), (3, '2024-12'), (4, '2025-01'), (5, '2025-02'), (6, '2025-03'), (7, '2024-10')) s(step, m)),
loads AS (SELECT r.*, s.step AS load_step FROM (SELECT *, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS file_month FROM yellow_trips WHERE source_file IN (SELECT file_name FROM avail WHERE category = 'yellow' AND file_month BETWEEN '2024-10' AND '2025-03')) r JOIN steps s ON s.m = r.file_month),
state AS (SELECT k.step, l.* EXCLUDE (step) FROM steps k JOIN (SELECT *, load_step AS step FROM loads) l ON l.load_step <= k.step),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY step, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime ORDER BY load_step DESC, file_row DESC) AS rn FROM state) WHERE rn = 1)
SELECT s.step, s.m AS file_month, CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(CAST(round(fare_amount * 100) AS BIGINT)) AS BIGINT) AS fare_cents
FROM kept k JOIN steps s ON s.step = k.step GROUP BY s.step, s.m
