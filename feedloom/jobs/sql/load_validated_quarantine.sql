WITH latest AS (
  SELECT * FROM (
    SELECT split_part(url, '?', 1) AS object_url, status_code,
           row_number() OVER (PARTITION BY split_part(url, '?', 1) ORDER BY probed_at DESC, status_code ASC) AS rn
    FROM tripdata_listing) WHERE rn = 1
), avail AS (
  SELECT regexp_extract(object_url, '[^/]*$') AS file_name,
         regexp_extract(object_url, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS file_month,
         regexp_extract(regexp_extract(object_url, '[^/]*$'), '^(.*)_tripdata_', 1) AS category
  FROM latest
  WHERE status_code BETWEEN 200 AND 299
    AND object_url = 'https://trip-records.example.org/trip-data/' || regexp_extract(object_url, '[^/]*$')
),
t AS (SELECT file_month, (coalesce(TRY_CAST(VendorID AS DOUBLE) IS NULL OR isnan(TRY_CAST(VendorID AS DOUBLE)) OR TRY_CAST(VendorID AS DOUBLE) <= 0, true)
       OR coalesce(TRY_CAST(RatecodeID AS DOUBLE) IS NULL OR isnan(TRY_CAST(RatecodeID AS DOUBLE)) OR TRY_CAST(RatecodeID AS DOUBLE) <= 0 OR TRY_CAST(RatecodeID AS DOUBLE) <> floor(TRY_CAST(RatecodeID AS DOUBLE)), true)
       OR coalesce(TRY_CAST(extra AS DOUBLE) IS NULL OR isnan(TRY_CAST(extra AS DOUBLE)) OR TRY_CAST(extra AS DOUBLE) <= 0, true)
       OR coalesce(TRY_CAST(tolls_amount AS DOUBLE) IS NULL OR isnan(TRY_CAST(tolls_amount AS DOUBLE)) OR TRY_CAST(tolls_amount AS DOUBLE) <= 0, true)
       OR coalesce(TRY_CAST(trip_distance AS DOUBLE) IS NULL OR isnan(TRY_CAST(trip_distance AS DOUBLE)) OR TRY_CAST(trip_distance AS DOUBLE) <= 0, true)
       OR coalesce(TRY_CAST(PULocationID AS DOUBLE) IS NULL OR isnan(TRY_CAST(PULocationID AS DOUBLE)) OR TRY_CAST(PULocationID AS DOUBLE) <= 0, true)
       OR coalesce(TRY_CAST(DOLocationID AS DOUBLE) IS NULL OR isnan(TRY_CAST(DOLocationID AS DOUBLE)) OR TRY_CAST(DOLocationID AS DOUBLE) <= 0 OR TRY_CAST(DOLocationID AS DOUBLE) <> floor(TRY_CAST(DOLocationID AS DOUBLE)), true)
       OR coalesce(TRY_CAST(passenger_count AS DOUBLE) IS NULL OR isnan(TRY_CAST(passenger_count AS DOUBLE)) OR TRY_CAST(passenger_count AS DOUBLE) <= 0, true)
       OR coalesce(TRY_CAST(total_amount AS DOUBLE) IS NULL OR isnan(TRY_CAST(total_amount AS DOUBLE)) OR TRY_CAST(total_amount AS DOUBLE) <= 0, true)
       OR coalesce(TRY_CAST(fare_amount AS DOUBLE) IS NULL OR isnan(TRY_CAST(fare_amount AS DOUBLE)) OR TRY_CAST(fare_amount AS DOUBLE) <= 0, true)
       OR coalesce(TRY_CAST(improvement_surcharge AS DOUBLE) IS NULL OR isnan(TRY_CAST(improvement_surcharge AS DOUBLE)) OR TRY_CAST(improvement_surcharge AS DOUBLE) <= 0, true)
       OR coalesce(TRY_CAST(cbd_congestion_fee AS DOUBLE) IS NULL OR isnan(TRY_CAST(cbd_congestion_fee AS DOUBLE)) OR TRY_CAST(cbd_congestion_fee AS DOUBLE) <= 0, true)
       OR coalesce(TRY_CAST(congestion_surcharge AS DOUBLE) IS NULL OR isnan(TRY_CAST(congestion_surcharge AS DOUBLE)) OR TRY_CAST(congestion_surcharge AS DOUBLE) <= 0, true)
       OR coalesce(TRY_CAST(mta_tax AS DOUBLE) IS NULL OR isnan(TRY_CAST(mta_tax AS DOUBLE)) OR TRY_CAST(mta_tax AS DOUBLE) <= 0, true)
       OR coalesce(TRY_CAST(store_and_fwd_flag AS DOUBLE) IS NULL OR isnan(TRY_CAST(store_and_fwd_flag AS DOUBLE)) OR TRY_CAST(store_and_fwd_flag AS DOUBLE) <= 0, true)
       OR coalesce(TRY_CAST(payment_type AS DOUBLE) IS NULL OR isnan(TRY_CAST(payment_type AS DOUBLE)) OR TRY_CAST(payment_type AS DOUBLE) <= 0 OR TRY_CAST(payment_type AS DOUBLE) <> floor(TRY_CAST(payment_type AS DOUBLE)), true)
       OR coalesce(TRY_CAST(tip_amount AS DOUBLE) IS NULL OR isnan(TRY_CAST(tip_amount AS DOUBLE)) OR TRY_CAST(tip_amount AS DOUBLE) <= 0, true)
       OR tpep_pickup_datetime IS NULL
       OR tpep_dropoff_datetime IS NULL
       OR coalesce(TRY_CAST(Airport_fee AS DOUBLE) IS NULL OR isnan(TRY_CAST(Airport_fee AS DOUBLE)) OR TRY_CAST(Airport_fee AS DOUBLE) <= 0, true)) AS broken FROM (SELECT *, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS file_month FROM yellow_trips WHERE source_file IN (SELECT file_name FROM avail WHERE category = 'yellow' AND file_month BETWEEN '2024-10' AND '2025-03')) d)
SELECT file_month, CAST(count(*) AS BIGINT) AS n_rows, CAST(sum((NOT broken)::INT) AS BIGINT) AS n_valid,
       CAST(sum(broken::INT) AS BIGINT) AS n_rejected
FROM t GROUP BY file_month
