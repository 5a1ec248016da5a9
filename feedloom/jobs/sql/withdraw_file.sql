WITH stored AS (
  SELECT * FROM (SELECT * EXCLUDE (rn, fm) FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime ORDER BY fm DESC, file_row DESC) AS rn
    FROM (SELECT *, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS fm FROM yellow_trips WHERE regexp_extract(source_file, '(\d{4}-\d{2})', 1) BETWEEN '2024-10' AND '2025-03')) WHERE rn = 1)
),
others AS (
  SELECT * FROM (SELECT * EXCLUDE (rn, fm) FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime ORDER BY fm DESC, file_row DESC) AS rn
    FROM (SELECT *, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS fm FROM yellow_trips WHERE regexp_extract(source_file, '(\d{4}-\d{2})', 1) BETWEEN '2024-10' AND '2025-03' AND source_file <> 'yellow_tripdata_2025-01.parquet')) WHERE rn = 1)
),
before AS (
  SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS n_rows, count(*) FILTER (source_file = 'yellow_tripdata_2025-01.parquet') AS n_from_file
  FROM stored GROUP BY 1
),
after AS (
  SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS n_rows, sum(CAST(round(fare_amount * 100) AS BIGINT)) AS fare_cents
  FROM others GROUP BY 1
)
SELECT pickup_month, CAST(b.n_rows AS BIGINT) AS n_rows_before, CAST(b.n_rows - coalesce(a.n_rows, 0) AS BIGINT) AS n_removed,
       CAST(b.n_from_file - (b.n_rows - coalesce(a.n_rows, 0)) AS BIGINT) AS n_restored, CAST(coalesce(a.n_rows, 0) AS BIGINT) AS n_rows_after,
       CAST(coalesce(a.fare_cents, 0) AS BIGINT) AS fare_cents_after
FROM before b LEFT JOIN after a USING (pickup_month)
