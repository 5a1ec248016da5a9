WITH pos AS (
  SELECT source_file, file_row, row_number() OVER (PARTITION BY source_file ORDER BY file_row) - 1 AS p FROM yellow_trips
)
SELECT source_file, CAST(p // 1000 AS BIGINT) AS batch_no, CAST(count(*) AS BIGINT) AS n_rows,
       min(file_row) AS min_file_row, max(file_row) AS max_file_row
FROM pos GROUP BY source_file, p // 1000
