WITH t AS (SELECT *, regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS fm FROM yellow_trips),
per AS (SELECT fm, count(*) AS n FROM t GROUP BY fm),
b AS (
  SELECT fm AS file_month, 'VendorID' AS field, coalesce(TRY_CAST(VendorID AS DOUBLE) IS NULL OR isnan(TRY_CAST(VendorID AS DOUBLE)) OR TRY_CAST(VendorID AS DOUBLE) <= 0, true) AS broken FROM t
  UNION ALL
  SELECT fm AS file_month, 'RatecodeID' AS field, coalesce(TRY_CAST(RatecodeID AS DOUBLE) IS NULL OR isnan(TRY_CAST(RatecodeID AS DOUBLE)) OR TRY_CAST(RatecodeID AS DOUBLE) <= 0 OR TRY_CAST(RatecodeID AS DOUBLE) <> floor(TRY_CAST(RatecodeID AS DOUBLE)), true) AS broken FROM t
  UNION ALL
  SELECT fm AS file_month, 'extra' AS field, coalesce(TRY_CAST(extra AS DOUBLE) IS NULL OR isnan(TRY_CAST(extra AS DOUBLE)) OR TRY_CAST(extra AS DOUBLE) <= 0, true) AS broken FROM t
  UNION ALL
  SELECT fm AS file_month, 'tolls_amount' AS field, coalesce(TRY_CAST(tolls_amount AS DOUBLE) IS NULL OR isnan(TRY_CAST(tolls_amount AS DOUBLE)) OR TRY_CAST(tolls_amount AS DOUBLE) <= 0, true) AS broken FROM t
  UNION ALL
  SELECT fm AS file_month, 'trip_distance' AS field, coalesce(TRY_CAST(trip_distance AS DOUBLE) IS NULL OR isnan(TRY_CAST(trip_distance AS DOUBLE)) OR TRY_CAST(trip_distance AS DOUBLE) <= 0, true) AS broken FROM t
  UNION ALL
  SELECT fm AS file_month, 'PULocationID' AS field, coalesce(TRY_CAST(PULocationID AS DOUBLE) IS NULL OR isnan(TRY_CAST(PULocationID AS DOUBLE)) OR TRY_CAST(PULocationID AS DOUBLE) <= 0, true) AS broken FROM t
  UNION ALL
  SELECT fm AS file_month, 'DOLocationID' AS field, coalesce(TRY_CAST(DOLocationID AS DOUBLE) IS NULL OR isnan(TRY_CAST(DOLocationID AS DOUBLE)) OR TRY_CAST(DOLocationID AS DOUBLE) <= 0 OR TRY_CAST(DOLocationID AS DOUBLE) <> floor(TRY_CAST(DOLocationID AS DOUBLE)), true) AS broken FROM t
  UNION ALL
  SELECT fm AS file_month, 'passenger_count' AS field, coalesce(TRY_CAST(passenger_count AS DOUBLE) IS NULL OR isnan(TRY_CAST(passenger_count AS DOUBLE)) OR TRY_CAST(passenger_count AS DOUBLE) <= 0, true) AS broken FROM t
  UNION ALL
  SELECT fm AS file_month, 'total_amount' AS field, coalesce(TRY_CAST(total_amount AS DOUBLE) IS NULL OR isnan(TRY_CAST(total_amount AS DOUBLE)) OR TRY_CAST(total_amount AS DOUBLE) <= 0, true) AS broken FROM t
  UNION ALL
  SELECT fm AS file_month, 'fare_amount' AS field, coalesce(TRY_CAST(fare_amount AS DOUBLE) IS NULL OR isnan(TRY_CAST(fare_amount AS DOUBLE)) OR TRY_CAST(fare_amount AS DOUBLE) <= 0, true) AS broken FROM t
  UNION ALL
  SELECT fm AS file_month, 'improvement_surcharge' AS field, coalesce(TRY_CAST(improvement_surcharge AS DOUBLE) IS NULL OR isnan(TRY_CAST(improvement_surcharge AS DOUBLE)) OR TRY_CAST(improvement_surcharge AS DOUBLE) <= 0, true) AS broken FROM t
  UNION ALL
  SELECT fm AS file_month, 'cbd_congestion_fee' AS field, coalesce(TRY_CAST(cbd_congestion_fee AS DOUBLE) IS NULL OR isnan(TRY_CAST(cbd_congestion_fee AS DOUBLE)) OR TRY_CAST(cbd_congestion_fee AS DOUBLE) <= 0, true) AS broken FROM t
  UNION ALL
  SELECT fm AS file_month, 'congestion_surcharge' AS field, coalesce(TRY_CAST(congestion_surcharge AS DOUBLE) IS NULL OR isnan(TRY_CAST(congestion_surcharge AS DOUBLE)) OR TRY_CAST(congestion_surcharge AS DOUBLE) <= 0, true) AS broken FROM t
  UNION ALL
  SELECT fm AS file_month, 'mta_tax' AS field, coalesce(TRY_CAST(mta_tax AS DOUBLE) IS NULL OR isnan(TRY_CAST(mta_tax AS DOUBLE)) OR TRY_CAST(mta_tax AS DOUBLE) <= 0, true) AS broken FROM t
  UNION ALL
  SELECT fm AS file_month, 'store_and_fwd_flag' AS field, coalesce(TRY_CAST(store_and_fwd_flag AS DOUBLE) IS NULL OR isnan(TRY_CAST(store_and_fwd_flag AS DOUBLE)) OR TRY_CAST(store_and_fwd_flag AS DOUBLE) <= 0, true) AS broken FROM t
  UNION ALL
  SELECT fm AS file_month, 'payment_type' AS field, coalesce(TRY_CAST(payment_type AS DOUBLE) IS NULL OR isnan(TRY_CAST(payment_type AS DOUBLE)) OR TRY_CAST(payment_type AS DOUBLE) <= 0 OR TRY_CAST(payment_type AS DOUBLE) <> floor(TRY_CAST(payment_type AS DOUBLE)), true) AS broken FROM t
  UNION ALL
  SELECT fm AS file_month, 'tip_amount' AS field, coalesce(TRY_CAST(tip_amount AS DOUBLE) IS NULL OR isnan(TRY_CAST(tip_amount AS DOUBLE)) OR TRY_CAST(tip_amount AS DOUBLE) <= 0, true) AS broken FROM t
  UNION ALL
  SELECT fm AS file_month, 'tpep_pickup_datetime' AS field, tpep_pickup_datetime IS NULL AS broken FROM t
  UNION ALL
  SELECT fm AS file_month, 'tpep_dropoff_datetime' AS field, tpep_dropoff_datetime IS NULL AS broken FROM t
  UNION ALL
  SELECT fm AS file_month, 'Airport_fee' AS field, coalesce(TRY_CAST(Airport_fee AS DOUBLE) IS NULL OR isnan(TRY_CAST(Airport_fee AS DOUBLE)) OR TRY_CAST(Airport_fee AS DOUBLE) <= 0, true) AS broken FROM t
)
SELECT b.file_month, b.field, CAST(count(*) AS BIGINT) AS n_broken, count(*) / any_value(per.n) AS share
FROM b JOIN per ON per.fm = b.file_month WHERE b.broken GROUP BY b.file_month, b.field
