WITH pos AS (
  SELECT source_file, file_row, row_number() OVER (PARTITION BY source_file ORDER BY file_row) - 1 AS p FROM yellow_trips
)
SELECT source_file, CAST(count(*) AS BIGINT) AS n_rows_kept, max(file_row) AS max_file_row_kept
FROM pos WHERE p < 2000 GROUP BY source_file
