WITH t AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT tpep_pickup_datetime AS pickup, CAST(PULocationID AS DOUBLE) AS zone, source_file,
           row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime
                              ORDER BY regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) DESC, file_row DESC) AS rn
    FROM yellow_trips) WHERE rn = 1
  UNION ALL
  SELECT * EXCLUDE (rn) FROM (
    SELECT lpep_pickup_datetime, CAST(PULocationID AS DOUBLE), source_file,
           row_number() OVER (PARTITION BY VendorID, lpep_pickup_datetime, lpep_dropoff_datetime
                              ORDER BY regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) DESC, file_row DESC) AS rn
    FROM green_trips) WHERE rn = 1
  UNION ALL
  SELECT pickup_datetime, CAST(PULocationID AS DOUBLE), source_file FROM fhvhv_trips
), edge AS (
  SELECT CAST(max(regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1)) || '-01' AS DATE) + INTERVAL 1 MONTH AS after FROM t WHERE zone IS NOT NULL
), week AS (
  SELECT CAST(after + to_days(CAST((8 - isodow(after)) % 7 AS INTEGER)) AS TIMESTAMP) AS monday, CAST(date_trunc('week', after) AS TIMESTAMP) AS last_monday FROM edge
), hourly AS (
  SELECT CAST(t.zone AS INTEGER) AS zone_id, date_trunc('hour', t.pickup) AS slot, count(*) AS n
  FROM t, week WHERE t.zone IS NOT NULL AND t.pickup >= week.last_monday - INTERVAL 56 DAY AND t.pickup < week.last_monday
  GROUP BY 1, 2
)
SELECT z.zone_id, any_value(week.monday) + to_hours(z.hour_of_week) AS forecast_hour, coalesce(sum(h.n), 0) / 8.0 AS predicted_pickups
FROM (SELECT DISTINCT zone_id, unnest(range(168)) AS hour_of_week FROM hourly) z CROSS JOIN week
LEFT JOIN hourly h ON h.zone_id = z.zone_id AND (isodow(h.slot) - 1) * 24 + hour(h.slot) = z.hour_of_week
GROUP BY z.zone_id, z.hour_of_week
