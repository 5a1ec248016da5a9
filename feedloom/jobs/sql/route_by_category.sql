WITH latest AS (
  SELECT * FROM (
    SELECT split_part(url, '?', 1) AS object_url, status_code,
           row_number() OVER (PARTITION BY split_part(url, '?', 1) ORDER BY probed_at DESC, status_code ASC) AS rn
    FROM tripdata_listing) WHERE rn = 1
), files AS (
  SELECT c.category, strftime(DATE '2024-10-01' + to_months(i::INTEGER), '%Y-%m') AS month
  FROM (VALUES ('yellow'), ('fhv')) c(category), range(0, 6) r(i)
)
SELECT f.category || '_tripdata_' || f.month || '.parquet' AS file_name, f.category || ':' || f.month AS resource_key,
       f.category AS table_name,
       CASE WHEN f.category = 'yellow' THEN ['VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime'] ELSE []::VARCHAR[] END AS primary_key
FROM files f JOIN latest l ON l.object_url = 'https://trip-records.example.org/trip-data/' || f.category || '_tripdata_' || f.month || '.parquet'
WHERE l.status_code BETWEEN 200 AND 299
