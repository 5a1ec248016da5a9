WITH after1 AS (SELECT * FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime ORDER BY source_file DESC, file_row DESC) AS rn FROM (SELECT * FROM yellow_trips WHERE source_file IN ('yellow_tripdata_2024-10.parquet', 'yellow_tripdata_2024-11.parquet', 'yellow_tripdata_2024-12.parquet'))) WHERE rn = 1)),
again AS (SELECT * FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime ORDER BY source_file DESC, file_row DESC) AS rn FROM (SELECT * FROM yellow_trips WHERE source_file IN ('yellow_tripdata_2024-11.parquet'))) WHERE rn = 1)),
after2 AS (SELECT * FROM after1 ANTI JOIN again USING (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime) UNION ALL SELECT * FROM again),
after3 AS (SELECT * FROM after2 UNION ALL SELECT * FROM (SELECT * FROM yellow_trips WHERE source_file IN ('yellow_tripdata_2025-01.parquet'))),
after4 AS (SELECT * FROM (SELECT * FROM yellow_trips WHERE source_file IN ('yellow_tripdata_2025-02.parquet', 'yellow_tripdata_2025-03.parquet'))),
states AS (
  SELECT 1 AS state, * FROM after1 UNION ALL SELECT 2, * FROM after2 UNION ALL SELECT 3, * FROM after3 UNION ALL SELECT 4, * FROM after4
),
keys AS (
  SELECT state, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, count(*) AS n, sum(CAST(round(fare_amount * 100) AS BIGINT)) AS cents, list_sort(list(source_file || ':' || file_row)) AS places
  FROM states GROUP BY ALL
)
SELECT CAST(coalesce(a.state, b.state + 1) AS INTEGER) AS load_no, coalesce(a.VendorID, b.VendorID) AS vendor_id,
       coalesce(a.tpep_pickup_datetime, b.tpep_pickup_datetime) AS tpep_pickup_datetime, coalesce(a.tpep_dropoff_datetime, b.tpep_dropoff_datetime) AS tpep_dropoff_datetime,
       CASE WHEN b.n IS NULL THEN 'inserted' WHEN a.n IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CAST(coalesce(b.n, 0) AS BIGINT) AS n_rows_before, CAST(coalesce(a.n, 0) AS BIGINT) AS n_rows_after,
       CAST(coalesce(b.cents, 0) AS BIGINT) AS fare_cents_before, CAST(coalesce(a.cents, 0) AS BIGINT) AS fare_cents_after
FROM keys a FULL JOIN (SELECT * FROM keys WHERE state < 4) b
  ON a.state = b.state + 1 AND a.VendorID = b.VendorID AND a.tpep_pickup_datetime = b.tpep_pickup_datetime AND a.tpep_dropoff_datetime = b.tpep_dropoff_datetime
WHERE a.places IS DISTINCT FROM b.places
