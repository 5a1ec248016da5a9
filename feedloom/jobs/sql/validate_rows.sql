WITH v AS (
  SELECT source_file, file_row, list_filter([
    CASE WHEN coalesce(TRY_CAST(VendorID AS DOUBLE) IS NULL OR isnan(TRY_CAST(VendorID AS DOUBLE)) OR TRY_CAST(VendorID AS DOUBLE) <= 0, true) THEN 'VendorID' END,
    CASE WHEN coalesce(TRY_CAST(RatecodeID AS DOUBLE) IS NULL OR isnan(TRY_CAST(RatecodeID AS DOUBLE)) OR TRY_CAST(RatecodeID AS DOUBLE) <= 0 OR TRY_CAST(RatecodeID AS DOUBLE) <> floor(TRY_CAST(RatecodeID AS DOUBLE)), true) THEN 'RatecodeID' END,
    CASE WHEN coalesce(TRY_CAST(extra AS DOUBLE) IS NULL OR isnan(TRY_CAST(extra AS DOUBLE)) OR TRY_CAST(extra AS DOUBLE) <= 0, true) THEN 'extra' END,
    CASE WHEN coalesce(TRY_CAST(tolls_amount AS DOUBLE) IS NULL OR isnan(TRY_CAST(tolls_amount AS DOUBLE)) OR TRY_CAST(tolls_amount AS DOUBLE) <= 0, true) THEN 'tolls_amount' END,
    CASE WHEN coalesce(TRY_CAST(trip_distance AS DOUBLE) IS NULL OR isnan(TRY_CAST(trip_distance AS DOUBLE)) OR TRY_CAST(trip_distance AS DOUBLE) <= 0, true) THEN 'trip_distance' END,
    CASE WHEN coalesce(TRY_CAST(PULocationID AS DOUBLE) IS NULL OR isnan(TRY_CAST(PULocationID AS DOUBLE)) OR TRY_CAST(PULocationID AS DOUBLE) <= 0, true) THEN 'PULocationID' END,
    CASE WHEN coalesce(TRY_CAST(DOLocationID AS DOUBLE) IS NULL OR isnan(TRY_CAST(DOLocationID AS DOUBLE)) OR TRY_CAST(DOLocationID AS DOUBLE) <= 0 OR TRY_CAST(DOLocationID AS DOUBLE) <> floor(TRY_CAST(DOLocationID AS DOUBLE)), true) THEN 'DOLocationID' END,
    CASE WHEN coalesce(TRY_CAST(passenger_count AS DOUBLE) IS NULL OR isnan(TRY_CAST(passenger_count AS DOUBLE)) OR TRY_CAST(passenger_count AS DOUBLE) <= 0, true) THEN 'passenger_count' END,
    CASE WHEN coalesce(TRY_CAST(total_amount AS DOUBLE) IS NULL OR isnan(TRY_CAST(total_amount AS DOUBLE)) OR TRY_CAST(total_amount AS DOUBLE) <= 0, true) THEN 'total_amount' END,
    CASE WHEN coalesce(TRY_CAST(fare_amount AS DOUBLE) IS NULL OR isnan(TRY_CAST(fare_amount AS DOUBLE)) OR TRY_CAST(fare_amount AS DOUBLE) <= 0, true) THEN 'fare_amount' END,
    CASE WHEN coalesce(TRY_CAST(improvement_surcharge AS DOUBLE) IS NULL OR isnan(TRY_CAST(improvement_surcharge AS DOUBLE)) OR TRY_CAST(improvement_surcharge AS DOUBLE) <= 0, true) THEN 'improvement_surcharge' END,
    CASE WHEN coalesce(TRY_CAST(cbd_congestion_fee AS DOUBLE) IS NULL OR isnan(TRY_CAST(cbd_congestion_fee AS DOUBLE)) OR TRY_CAST(cbd_congestion_fee AS DOUBLE) <= 0, true) THEN 'cbd_congestion_fee' END,
    CASE WHEN coalesce(TRY_CAST(congestion_surcharge AS DOUBLE) IS NULL OR isnan(TRY_CAST(congestion_surcharge AS DOUBLE)) OR TRY_CAST(congestion_surcharge AS DOUBLE) <= 0, true) THEN 'congestion_surcharge' END,
    CASE WHEN coalesce(TRY_CAST(mta_tax AS DOUBLE) IS NULL OR isnan(TRY_CAST(mta_tax AS DOUBLE)) OR TRY_CAST(mta_tax AS DOUBLE) <= 0, true) THEN 'mta_tax' END,
    CASE WHEN coalesce(TRY_CAST(store_and_fwd_flag AS DOUBLE) IS NULL OR isnan(TRY_CAST(store_and_fwd_flag AS DOUBLE)) OR TRY_CAST(store_and_fwd_flag AS DOUBLE) <= 0, true) THEN 'store_and_fwd_flag' END,
    CASE WHEN coalesce(TRY_CAST(payment_type AS DOUBLE) IS NULL OR isnan(TRY_CAST(payment_type AS DOUBLE)) OR TRY_CAST(payment_type AS DOUBLE) <= 0 OR TRY_CAST(payment_type AS DOUBLE) <> floor(TRY_CAST(payment_type AS DOUBLE)), true) THEN 'payment_type' END,
    CASE WHEN coalesce(TRY_CAST(tip_amount AS DOUBLE) IS NULL OR isnan(TRY_CAST(tip_amount AS DOUBLE)) OR TRY_CAST(tip_amount AS DOUBLE) <= 0, true) THEN 'tip_amount' END,
    CASE WHEN tpep_pickup_datetime IS NULL THEN 'tpep_pickup_datetime' END,
    CASE WHEN tpep_dropoff_datetime IS NULL THEN 'tpep_dropoff_datetime' END,
    CASE WHEN coalesce(TRY_CAST(Airport_fee AS DOUBLE) IS NULL OR isnan(TRY_CAST(Airport_fee AS DOUBLE)) OR TRY_CAST(Airport_fee AS DOUBLE) <= 0, true) THEN 'Airport_fee' END
  ], lambda x: x IS NOT NULL) AS violations
  FROM yellow_trips
)
SELECT source_file, file_row, violations, len(violations) = 0 AS is_valid FROM v
