WITH req AS (
  SELECT request_id, submitted_at, categories,
    CASE WHEN regexp_full_match(start_datetime, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}Z?)?')
         THEN TRY_CAST(replace(replace(start_datetime, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS start_at,
    CASE WHEN end_datetime IS NULL THEN date_trunc('month', submitted_at)::TIMESTAMP
         WHEN regexp_full_match(end_datetime, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}Z?)?')
         THEN TRY_CAST(replace(replace(end_datetime, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS end_at,
    categories IS NULL OR len(categories) = 0
      OR len(list_filter(categories, lambda x: x IS NULL OR x NOT IN ('yellow', 'green', 'fhv', 'fhvhv'))) = 0 AS cats_ok,
    coalesce(write_disposition, 'merge') AS disposition
  FROM load_requests
), bound AS (
  SELECT *,
    CASE WHEN NOT cats_ok THEN 'categories' WHEN start_at IS NULL THEN 'start' WHEN end_at IS NULL THEN 'end'
         WHEN end_at < start_at THEN 'order' WHEN disposition NOT IN ('merge', 'append', 'replace') THEN 'disposition' END AS error,
    CASE WHEN categories IS NULL OR len(categories) = 0 THEN ['fhv', 'fhvhv', 'green', 'yellow']
         ELSE list_sort(list_distinct(categories)) END AS cats
  FROM req
), steps AS (
  SELECT request_id, i, start_at + to_months(i::INTEGER) AS step_at, end_at
  FROM (SELECT request_id, start_at, end_at,
               unnest(generate_series(0, (year(end_at) * 12 + month(end_at)) - (year(start_at) * 12 + month(start_at)))) AS i
        FROM bound WHERE start_at IS NOT NULL AND end_at IS NOT NULL AND end_at >= start_at) g
), months AS (
  SELECT request_id, CAST(i AS INTEGER) AS step_no, step_at, strftime(step_at, '%Y-%m') AS month FROM steps WHERE step_at <= end_at
), manifest AS (
  SELECT b.request_id, b.submitted_at, c.category, m.month,
         c.category || '_tripdata_' || m.month || '.parquet' AS file_name,
         c.category || ':' || m.month AS resource_key,
         'https://trip-records.example.org/trip-data/' || c.category || '_tripdata_' || m.month || '.parquet' AS url
  FROM bound b JOIN (SELECT request_id, unnest(cats) AS category FROM bound) c ON c.request_id = b.request_id
  JOIN months m ON m.request_id = b.request_id
  WHERE b.error IS NULL
), latest AS (
  SELECT * FROM (
    SELECT split_part(url, '?', 1) AS object_url, status_code, content_length, error_text,
           row_number() OVER (PARTITION BY split_part(url, '?', 1) ORDER BY probed_at DESC, status_code ASC) AS rn
    FROM tripdata_listing) WHERE rn = 1
), state AS (
  SELECT m.*, l.status_code, l.content_length, l.error_text,
         coalesce(l.status_code BETWEEN 200 AND 299, false) AS available
  FROM manifest m LEFT JOIN latest l ON l.object_url = m.url
)
SELECT request_id, step_no, step_at, month FROM months
