WITH t AS (
SELECT 'yellow' AS category, source_file, tpep_pickup_datetime AS pickup, CAST(regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) || '-01' AS TIMESTAMP) AS m FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL
UNION ALL
SELECT 'green' AS category, source_file, lpep_pickup_datetime AS pickup, CAST(regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) || '-01' AS TIMESTAMP) AS m FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL
UNION ALL
SELECT 'fhv' AS category, source_file, pickup_datetime AS pickup, CAST(regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) || '-01' AS TIMESTAMP) AS m FROM fhv_trips WHERE pickup_datetime IS NOT NULL
UNION ALL
SELECT 'fhvhv' AS category, source_file, pickup_datetime AS pickup, CAST(regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) || '-01' AS TIMESTAMP) AS m FROM fhvhv_trips WHERE pickup_datetime IS NOT NULL
), b AS (
  SELECT category, source_file, pickup,
         CASE WHEN pickup >= m + INTERVAL 1 MONTH THEN 'later' WHEN pickup >= m THEN 'in_month'
              WHEN pickup >= m - INTERVAL 12 MONTH THEN 'earlier' ELSE 'far_past' END AS bucket
  FROM t
)
SELECT category, source_file, bucket, CAST(count(*) AS BIGINT) AS n_rows, min(pickup) AS min_pickup, max(pickup) AS max_pickup
FROM b GROUP BY 1, 2, 3
