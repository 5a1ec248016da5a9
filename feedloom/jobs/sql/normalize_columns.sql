WITH d AS (
  SELECT DISTINCT file_name, column_name AS raw_name,
         lower(regexp_replace(regexp_replace(column_name, '([a-z0-9])([A-Z])', '\1_\2', 'g'), '([A-Z])([A-Z][a-z])', '\1_\2', 'g')) AS normalized_name
  FROM footer_columns
), clash AS (
  SELECT DISTINCT normalized_name FROM d GROUP BY file_name, normalized_name HAVING count(DISTINCT raw_name) > 1
)
SELECT raw_name, normalized_name, CAST(count(DISTINCT file_name) AS INTEGER) AS n_files,
       normalized_name IN (SELECT normalized_name FROM clash) AS collides
FROM d GROUP BY raw_name, normalized_name
