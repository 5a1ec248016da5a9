WITH decl AS (
  SELECT file_name, column_name AS raw_name, type_name,
         regexp_extract(file_name, '^(.*)_tripdata_', 1) AS category,
         regexp_extract(file_name, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS file_month,
         lower(regexp_replace(regexp_replace(column_name, '([a-z0-9])([A-Z])', '\1_\2', 'g'), '([A-Z])([A-Z][a-z])', '\1_\2', 'g')) AS column_name,
         CASE type_name WHEN 'int32' THEN 'int' WHEN 'int64' THEN 'bigint' WHEN 'double' THEN 'double'
              WHEN 'string' THEN 'string' WHEN 'timestamp[us]' THEN 'timestamp_ntz' END AS spark_type
  FROM footer_columns
)
, cat_files AS (SELECT category, count(DISTINCT file_name) AS n FROM decl GROUP BY category),
drifting AS (
  SELECT d.category, d.column_name FROM decl d JOIN cat_files c USING (category)
  GROUP BY d.category, d.column_name, c.n
  HAVING count(DISTINCT (d.raw_name, d.type_name)) > 1 OR count(DISTINCT d.file_name) < c.n
)
SELECT category, column_name, raw_name, type_name, CAST(count(DISTINCT file_name) AS INTEGER) AS n_files,
       min(file_month) AS first_month, max(file_month) AS last_month
FROM decl WHERE (category, column_name) IN (SELECT (category, column_name) FROM drifting)
GROUP BY category, column_name, raw_name, type_name
