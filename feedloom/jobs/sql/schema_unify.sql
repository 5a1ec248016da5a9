WITH decl AS (
  SELECT file_name, column_name AS raw_name, type_name,
         regexp_extract(file_name, '^(.*)_tripdata_', 1) AS category,
         regexp_extract(file_name, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS file_month,
         lower(regexp_replace(regexp_replace(column_name, '([a-z0-9])([A-Z])', '\1_\2', 'g'), '([A-Z])([A-Z][a-z])', '\1_\2', 'g')) AS column_name,
         CASE type_name WHEN 'int32' THEN 'int' WHEN 'int64' THEN 'bigint' WHEN 'double' THEN 'double'
              WHEN 'string' THEN 'string' WHEN 'timestamp[us]' THEN 'timestamp_ntz' END AS spark_type
  FROM footer_columns
)
SELECT category, column_name,
  CASE WHEN count(DISTINCT spark_type) = 0 THEN 'void'
       WHEN count(DISTINCT spark_type) = 1 THEN min(spark_type)
       WHEN bool_and(spark_type IN ('int', 'bigint') OR spark_type IS NULL) THEN 'bigint'
       WHEN bool_and(spark_type IN ('int', 'bigint', 'double') OR spark_type IS NULL) THEN 'double'
       ELSE 'string' END AS spark_type,
  CAST(count(DISTINCT file_name) AS INTEGER) AS n_files, min(file_month) AS first_month, max(file_month) AS last_month
FROM decl GROUP BY category, column_name
