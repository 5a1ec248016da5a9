SELECT table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(k::INT) AS BIGINT) AS n_null_key_rows, sum(k::INT) = 0 AS load_allowed
FROM (SELECT 'yellow' AS table_name, VendorID IS NULL OR tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL AS k FROM yellow_trips
      UNION ALL
      SELECT 'green', VendorID IS NULL OR lpep_pickup_datetime IS NULL OR lpep_dropoff_datetime IS NULL FROM green_trips)
GROUP BY table_name
