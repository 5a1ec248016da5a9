SELECT 'yellow' AS category, source_file, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE passenger_count IS NULL) AS BIGINT) AS n_null_passengers,
  CAST(count(*) FILTER (WHERE trip_distance = 0) AS BIGINT) AS n_zero_distance,
  CAST(count(*) FILTER (WHERE fare_amount < 0) AS BIGINT) AS n_negative_fare,
  CAST(count(*) FILTER (WHERE NOT coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false)) AS BIGINT) AS n_bad_duration,
  CAST(count(*) FILTER (WHERE PULocationID NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
                           OR DOLocationID NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)) AS BIGINT) AS n_unknown_zone,
  CAST(count(*) FILTER (WHERE abs(total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0) + coalesce(cbd_congestion_fee, 0) + coalesce(Airport_fee, 0))) > 0.005) AS BIGINT) AS n_total_mismatch
FROM yellow_trips GROUP BY source_file
UNION ALL
SELECT 'green' AS category, source_file, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE passenger_count IS NULL) AS BIGINT) AS n_null_passengers,
  CAST(count(*) FILTER (WHERE trip_distance = 0) AS BIGINT) AS n_zero_distance,
  CAST(count(*) FILTER (WHERE fare_amount < 0) AS BIGINT) AS n_negative_fare,
  CAST(count(*) FILTER (WHERE NOT coalesce(lpep_dropoff_datetime > lpep_pickup_datetime, false)) AS BIGINT) AS n_bad_duration,
  CAST(count(*) FILTER (WHERE PULocationID NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
                           OR DOLocationID NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)) AS BIGINT) AS n_unknown_zone,
  CAST(count(*) FILTER (WHERE abs(total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0) + coalesce(cbd_congestion_fee, 0))) > 0.005) AS BIGINT) AS n_total_mismatch
FROM green_trips GROUP BY source_file
