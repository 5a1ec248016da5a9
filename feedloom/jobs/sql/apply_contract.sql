SELECT source_file, file_row,
  TRY_CAST(VendorID AS DOUBLE) AS vendor_id,
  CASE WHEN TRY_CAST(RatecodeID AS DOUBLE) = floor(TRY_CAST(RatecodeID AS DOUBLE)) THEN CAST(TRY_CAST(RatecodeID AS DOUBLE) AS BIGINT) END AS ratecode_id,
  TRY_CAST(extra AS DOUBLE) AS extra, TRY_CAST(tolls_amount AS DOUBLE) AS tolls_amount,
  TRY_CAST(trip_distance AS DOUBLE) AS trip_distance, TRY_CAST(PULocationID AS DOUBLE) AS pu_location_id,
  CASE WHEN TRY_CAST(DOLocationID AS DOUBLE) = floor(TRY_CAST(DOLocationID AS DOUBLE)) THEN CAST(TRY_CAST(DOLocationID AS DOUBLE) AS BIGINT) END AS do_location_id,
  TRY_CAST(passenger_count AS DOUBLE) AS passenger_count, TRY_CAST(total_amount AS DOUBLE) AS total_amount,
  TRY_CAST(fare_amount AS DOUBLE) AS fare_amount, TRY_CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge,
  TRY_CAST(cbd_congestion_fee AS DOUBLE) AS cbd_congestion_fee, TRY_CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge,
  TRY_CAST(mta_tax AS DOUBLE) AS mta_tax, TRY_CAST(store_and_fwd_flag AS DOUBLE) AS store_and_fwd_flag,
  CASE WHEN TRY_CAST(payment_type AS DOUBLE) = floor(TRY_CAST(payment_type AS DOUBLE)) THEN CAST(TRY_CAST(payment_type AS DOUBLE) AS BIGINT) END AS payment_type,
  TRY_CAST(tip_amount AS DOUBLE) AS tip_amount,
  tpep_pickup_datetime, tpep_dropoff_datetime,
  TRY_CAST(Airport_fee AS DOUBLE) AS airport_fee
FROM yellow_trips
