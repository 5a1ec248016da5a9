WITH grid AS (
  SELECT c.category, strftime(DATE '2024-10-01' + to_months(i::INTEGER), '%Y-%m') AS month
  FROM (VALUES ('yellow'), ('green'), ('fhv'), ('fhvhv')) c(category), range(0, 7) r(i)
), latest AS (
  SELECT * FROM (
    SELECT split_part(url, '?', 1) AS object_url, status_code,
           row_number() OVER (PARTITION BY split_part(url, '?', 1) ORDER BY probed_at DESC, status_code ASC) AS rn
    FROM tripdata_listing) WHERE rn = 1
), delivered AS (
  SELECT source_file, count(*) AS n FROM yellow_trips GROUP BY 1
  UNION ALL SELECT source_file, count(*) FROM green_trips GROUP BY 1
  UNION ALL SELECT source_file, count(*) FROM fhv_trips GROUP BY 1
  UNION ALL SELECT source_file, count(*) FROM fhvhv_trips GROUP BY 1
)
SELECT g.category, g.month, l.status_code,
       CASE WHEN l.status_code BETWEEN 200 AND 299 THEN 'available'
            WHEN l.status_code IN (401, 403) THEN 'forbidden'
            WHEN l.status_code IS NULL OR l.status_code = 404 THEN 'absent'
            ELSE 'error' END AS state,
       CAST(coalesce(d.n, 0) AS BIGINT) AS n_rows_delivered
FROM grid g
LEFT JOIN latest l ON l.object_url = 'https://trip-records.example.org/trip-data/' || g.category || '_tripdata_' || g.month || '.parquet'
LEFT JOIN delivered d ON d.source_file = g.category || '_tripdata_' || g.month || '.parquet'
