SELECT 'yellow' AS category, source_file, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT r) AS BIGINT) AS n_distinct_rows, CAST(count(DISTINCT rec) AS BIGINT) AS n_distinct_records
FROM (SELECT source_file, t AS r, struct_pack(* COLUMNS(* EXCLUDE (file_row))) AS rec FROM yellow_trips t) GROUP BY source_file
UNION ALL
SELECT 'green' AS category, source_file, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT r) AS BIGINT) AS n_distinct_rows, CAST(count(DISTINCT rec) AS BIGINT) AS n_distinct_records
FROM (SELECT source_file, t AS r, struct_pack(* COLUMNS(* EXCLUDE (file_row))) AS rec FROM green_trips t) GROUP BY source_file
UNION ALL
SELECT 'fhv' AS category, source_file, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT r) AS BIGINT) AS n_distinct_rows, CAST(count(DISTINCT rec) AS BIGINT) AS n_distinct_records
FROM (SELECT source_file, t AS r, struct_pack(* COLUMNS(* EXCLUDE (file_row))) AS rec FROM fhv_trips t) GROUP BY source_file
UNION ALL
SELECT 'fhvhv' AS category, source_file, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT r) AS BIGINT) AS n_distinct_rows, CAST(count(DISTINCT rec) AS BIGINT) AS n_distinct_records
FROM (SELECT source_file, t AS r, struct_pack(* COLUMNS(* EXCLUDE (file_row))) AS rec FROM fhvhv_trips t) GROUP BY source_file
