SELECT 'yellow' AS category, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS file_month, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE cbd_congestion_fee IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE cbd_congestion_fee = 0) AS BIGINT) AS n_zero,
  CAST(count(*) FILTER (WHERE cbd_congestion_fee > 0) AS BIGINT) AS n_positive, CAST(count(*) FILTER (WHERE cbd_congestion_fee < 0) AS BIGINT) AS n_negative
FROM yellow_trips GROUP BY 2
UNION ALL
SELECT 'green' AS category, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS file_month, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE cbd_congestion_fee IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE cbd_congestion_fee = 0) AS BIGINT) AS n_zero,
  CAST(count(*) FILTER (WHERE cbd_congestion_fee > 0) AS BIGINT) AS n_positive, CAST(count(*) FILTER (WHERE cbd_congestion_fee < 0) AS BIGINT) AS n_negative
FROM green_trips GROUP BY 2
UNION ALL
SELECT 'fhvhv' AS category, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS file_month, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE cbd_congestion_fee IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE cbd_congestion_fee = 0) AS BIGINT) AS n_zero,
  CAST(count(*) FILTER (WHERE cbd_congestion_fee > 0) AS BIGINT) AS n_positive, CAST(count(*) FILTER (WHERE cbd_congestion_fee < 0) AS BIGINT) AS n_negative
FROM fhvhv_trips GROUP BY 2
