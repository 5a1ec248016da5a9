SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, CAST(count(*) AS BIGINT) AS n_keys
FROM (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime FROM yellow_trips
      WHERE source_file = 'yellow_tripdata_2025-01.parquet')
GROUP BY 1
