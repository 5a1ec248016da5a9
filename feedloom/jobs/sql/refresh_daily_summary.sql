WITH delivered AS (
  SELECT 'yellow' AS category, VendorID AS vendor, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, source_file, file_row, fare_amount FROM yellow_trips
  UNION ALL
  SELECT 'green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, source_file, file_row, fare_amount FROM green_trips
), versions AS (
  -- what each load stores of a key
  SELECT category, vendor, pickup, dropoff, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS load_month,
         CAST(round(fare_amount * 100) AS BIGINT) AS cents
  FROM delivered
  WHERE regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) BETWEEN '2024-10' AND '2025-03'
  QUALIFY row_number() OVER (PARTITION BY category, vendor, pickup, dropoff, source_file ORDER BY file_row DESC) = 1
), steps AS (
  -- what it adds to the key's day
  SELECT category, load_month, CAST(pickup AS DATE) AS pickup_date,
         CASE WHEN lag(load_month) OVER same_key IS NULL THEN 1 ELSE 0 END AS trips,
         coalesce(cents, 0) - coalesce(lag(cents) OVER same_key, 0) AS cents,
         (cents IS NOT NULL)::INT - coalesce((lag(cents) OVER same_key IS NOT NULL)::INT, 0) AS fares
  FROM versions WINDOW same_key AS (PARTITION BY category, vendor, pickup, dropoff ORDER BY load_month)
), days AS (
  SELECT category, load_month, pickup_date, sum(sum(trips)) OVER so_far AS n_trips,
         CASE WHEN sum(sum(fares)) OVER so_far > 0 THEN sum(sum(cents)) OVER so_far END AS fare_cents
  FROM steps GROUP BY category, load_month, pickup_date
  WINDOW so_far AS (PARTITION BY category, pickup_date ORDER BY load_month)
)
SELECT category, load_month, pickup_date, CAST(n_trips AS BIGINT) AS n_trips, CAST(fare_cents AS BIGINT) AS fare_cents
FROM days
QUALIFY (n_trips, fare_cents) IS DISTINCT FROM lag((n_trips, fare_cents)) OVER (PARTITION BY category, pickup_date ORDER BY load_month)
