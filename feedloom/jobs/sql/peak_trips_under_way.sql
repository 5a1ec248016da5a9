WITH trips AS (
  SELECT DISTINCT 'yellow' AS category, VendorID::VARCHAR AS a, NULL::BIGINT AS b, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM yellow_trips
  UNION ALL
  SELECT DISTINCT 'green', VendorID::VARCHAR, NULL, lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips
  UNION ALL
  SELECT DISTINCT 'fhv', source_file, file_row, pickup_datetime, dropOff_datetime FROM fhv_trips
  UNION ALL
  SELECT DISTINCT 'fhvhv', source_file, file_row, pickup_datetime, dropoff_datetime FROM fhvhv_trips
), under_way AS (
  SELECT * FROM trips WHERE d > p
), steps AS (
  SELECT category, p AS t, 1 AS step FROM under_way
  UNION ALL
  SELECT category, d, -1 FROM under_way
  UNION ALL
  -- every midnight that a trip sees
  SELECT category, unnest(generate_series(date_trunc('day', p) + INTERVAL 1 DAY, d - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)), 0 FROM under_way
), instants AS (
  SELECT category, t, sum(sum(step)) OVER (PARTITION BY category ORDER BY t) AS n FROM steps GROUP BY category, t
)
SELECT category, CAST(t AS DATE) AS date, CAST(n AS BIGINT) AS peak_trips, t AS peak_at
FROM instants WHERE n > 0
QUALIFY row_number() OVER (PARTITION BY category, CAST(t AS DATE) ORDER BY n DESC, t) = 1
