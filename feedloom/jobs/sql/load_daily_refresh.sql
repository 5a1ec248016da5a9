WITH days AS (SELECT DISTINCT CAST(probed_at AS DATE) AS run_date FROM tripdata_listing),
wanted AS (
  SELECT category, strftime(DATE '2024-10-01' + to_months(i::INTEGER), '%Y-%m') AS month,
         category || '_tripdata_' || strftime(DATE '2024-10-01' + to_months(i::INTEGER), '%Y-%m') || '.parquet' AS file_name
  FROM (VALUES ('yellow'), ('green'), ('fhv'), ('fhvhv')) c(category), range(0, 6) r(i)
),
latest AS (
  SELECT run_date, w.*, status_code, content_length, last_modified,
         row_number() OVER (PARTITION BY run_date, file_name ORDER BY probed_at DESC, status_code, content_length DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn
  FROM days, tripdata_listing l JOIN wanted w ON split_part(l.url, '?', 1) = 'https://trip-records.example.org/trip-data/' || w.file_name
  WHERE CAST(l.probed_at AS DATE) <= run_date
),
served AS (
  SELECT *, row_number() OVER day AS nth, lag(content_length) OVER day AS old_length, lag(last_modified) OVER day AS old_modified
  FROM latest WHERE rn = 1 AND status_code BETWEEN 200 AND 299 WINDOW day AS (PARTITION BY file_name ORDER BY run_date)
),
loads AS (
  SELECT * FROM served WHERE nth = 1 OR content_length IS DISTINCT FROM old_length OR last_modified IS DISTINCT FROM old_modified
),
held AS (SELECT d.run_date, file_name, month, max(l.run_date) AS last_load FROM days d JOIN loads l ON l.run_date <= d.run_date GROUP BY ALL),
stored AS (
  SELECT run_date, 'yellow' AS table_name, count(*) AS n_rows, sum(CAST(round(fare_amount * 100) AS BIGINT)) AS cents
  FROM (SELECT r.run_date, t.fare_amount,
          row_number() OVER (PARTITION BY r.run_date, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime ORDER BY r.last_load DESC, r.month DESC, file_row DESC) AS rn
        FROM yellow_trips t JOIN held r ON r.file_name = t.source_file)
  WHERE rn = 1 GROUP BY 1
  UNION ALL
  SELECT run_date, 'green' AS table_name, count(*) AS n_rows, sum(CAST(round(fare_amount * 100) AS BIGINT)) AS cents
  FROM (SELECT r.run_date, t.fare_amount,
          row_number() OVER (PARTITION BY r.run_date, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime ORDER BY r.last_load DESC, r.month DESC, file_row DESC) AS rn
        FROM green_trips t JOIN held r ON r.file_name = t.source_file)
  WHERE rn = 1 GROUP BY 1
  UNION ALL
  SELECT run_date, 'fhv', count(*), NULL FROM fhv_trips t JOIN held r ON r.file_name = t.source_file GROUP BY 1
  UNION ALL
  SELECT run_date, 'fhvhv', count(*), sum(CAST(round(base_passenger_fare * 100) AS BIGINT)) FROM fhvhv_trips t JOIN held r ON r.file_name = t.source_file GROUP BY 1
)
SELECT d.run_date, c.table_name, CAST(count(*) FILTER (l.nth = 1) AS INTEGER) AS n_new, CAST(count(*) FILTER (l.nth > 1) AS INTEGER) AS n_republished,
       CAST(coalesce(any_value(s.n_rows), 0) AS BIGINT) AS n_rows_after,
       CAST(CASE WHEN c.table_name <> 'fhv' THEN coalesce(any_value(s.cents), 0) END AS BIGINT) AS fare_cents_after
FROM days d CROSS JOIN (VALUES ('yellow'), ('green'), ('fhv'), ('fhvhv')) c(table_name)
LEFT JOIN loads l ON l.run_date = d.run_date AND l.category = c.table_name
LEFT JOIN stored s ON s.run_date = d.run_date AND s.table_name = c.table_name
GROUP BY 1, 2
