SELECT 'yellow' AS category, source_file, column_name, n_rows, n_nulls FROM (
  SELECT source_file, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE "VendorID" IS NULL) AS BIGINT) AS "VendorID", CAST(count(*) FILTER (WHERE "tpep_pickup_datetime" IS NULL) AS BIGINT) AS "tpep_pickup_datetime", CAST(count(*) FILTER (WHERE "tpep_dropoff_datetime" IS NULL) AS BIGINT) AS "tpep_dropoff_datetime", CAST(count(*) FILTER (WHERE "passenger_count" IS NULL) AS BIGINT) AS "passenger_count", CAST(count(*) FILTER (WHERE "trip_distance" IS NULL) AS BIGINT) AS "trip_distance", CAST(count(*) FILTER (WHERE "RatecodeID" IS NULL) AS BIGINT) AS "RatecodeID", CAST(count(*) FILTER (WHERE "store_and_fwd_flag" IS NULL) AS BIGINT) AS "store_and_fwd_flag", CAST(count(*) FILTER (WHERE "PULocationID" IS NULL) AS BIGINT) AS "PULocationID", CAST(count(*) FILTER (WHERE "DOLocationID" IS NULL) AS BIGINT) AS "DOLocationID", CAST(count(*) FILTER (WHERE "payment_type" IS NULL) AS BIGINT) AS "payment_type", CAST(count(*) FILTER (WHERE "fare_amount" IS NULL) AS BIGINT) AS "fare_amount", CAST(count(*) FILTER (WHERE "extra" IS NULL) AS BIGINT) AS "extra", CAST(count(*) FILTER (WHERE "mta_tax" IS NULL) AS BIGINT) AS "mta_tax", CAST(count(*) FILTER (WHERE "tip_amount" IS NULL) AS BIGINT) AS "tip_amount", CAST(count(*) FILTER (WHERE "tolls_amount" IS NULL) AS BIGINT) AS "tolls_amount", CAST(count(*) FILTER (WHERE "improvement_surcharge" IS NULL) AS BIGINT) AS "improvement_surcharge", CAST(count(*) FILTER (WHERE "total_amount" IS NULL) AS BIGINT) AS "total_amount", CAST(count(*) FILTER (WHERE "congestion_surcharge" IS NULL) AS BIGINT) AS "congestion_surcharge", CAST(count(*) FILTER (WHERE "Airport_fee" IS NULL) AS BIGINT) AS "Airport_fee", CAST(count(*) FILTER (WHERE "cbd_congestion_fee" IS NULL) AS BIGINT) AS "cbd_congestion_fee" FROM yellow_trips GROUP BY source_file
) UNPIVOT (n_nulls FOR column_name IN ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee", "cbd_congestion_fee"))
UNION ALL
SELECT 'green' AS category, source_file, column_name, n_rows, n_nulls FROM (
  SELECT source_file, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE "VendorID" IS NULL) AS BIGINT) AS "VendorID", CAST(count(*) FILTER (WHERE "lpep_pickup_datetime" IS NULL) AS BIGINT) AS "lpep_pickup_datetime", CAST(count(*) FILTER (WHERE "lpep_dropoff_datetime" IS NULL) AS BIGINT) AS "lpep_dropoff_datetime", CAST(count(*) FILTER (WHERE "store_and_fwd_flag" IS NULL) AS BIGINT) AS "store_and_fwd_flag", CAST(count(*) FILTER (WHERE "RatecodeID" IS NULL) AS BIGINT) AS "RatecodeID", CAST(count(*) FILTER (WHERE "PULocationID" IS NULL) AS BIGINT) AS "PULocationID", CAST(count(*) FILTER (WHERE "DOLocationID" IS NULL) AS BIGINT) AS "DOLocationID", CAST(count(*) FILTER (WHERE "passenger_count" IS NULL) AS BIGINT) AS "passenger_count", CAST(count(*) FILTER (WHERE "trip_distance" IS NULL) AS BIGINT) AS "trip_distance", CAST(count(*) FILTER (WHERE "fare_amount" IS NULL) AS BIGINT) AS "fare_amount", CAST(count(*) FILTER (WHERE "extra" IS NULL) AS BIGINT) AS "extra", CAST(count(*) FILTER (WHERE "mta_tax" IS NULL) AS BIGINT) AS "mta_tax", CAST(count(*) FILTER (WHERE "tip_amount" IS NULL) AS BIGINT) AS "tip_amount", CAST(count(*) FILTER (WHERE "tolls_amount" IS NULL) AS BIGINT) AS "tolls_amount", CAST(count(*) FILTER (WHERE "ehail_fee" IS NULL) AS BIGINT) AS "ehail_fee", CAST(count(*) FILTER (WHERE "improvement_surcharge" IS NULL) AS BIGINT) AS "improvement_surcharge", CAST(count(*) FILTER (WHERE "total_amount" IS NULL) AS BIGINT) AS "total_amount", CAST(count(*) FILTER (WHERE "payment_type" IS NULL) AS BIGINT) AS "payment_type", CAST(count(*) FILTER (WHERE "trip_type" IS NULL) AS BIGINT) AS "trip_type", CAST(count(*) FILTER (WHERE "congestion_surcharge" IS NULL) AS BIGINT) AS "congestion_surcharge", CAST(count(*) FILTER (WHERE "cbd_congestion_fee" IS NULL) AS BIGINT) AS "cbd_congestion_fee" FROM green_trips GROUP BY source_file
) UNPIVOT (n_nulls FOR column_name IN ("VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag", "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type", "trip_type", "congestion_surcharge", "cbd_congestion_fee"))
UNION ALL
SELECT 'fhv' AS category, source_file, column_name, n_rows, n_nulls FROM (
  SELECT source_file, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE "dispatching_base_num" IS NULL) AS BIGINT) AS "dispatching_base_num", CAST(count(*) FILTER (WHERE "pickup_datetime" IS NULL) AS BIGINT) AS "pickup_datetime", CAST(count(*) FILTER (WHERE "dropOff_datetime" IS NULL) AS BIGINT) AS "dropOff_datetime", CAST(count(*) FILTER (WHERE "PUlocationID" IS NULL) AS BIGINT) AS "PUlocationID", CAST(count(*) FILTER (WHERE "DOlocationID" IS NULL) AS BIGINT) AS "DOlocationID", CAST(count(*) FILTER (WHERE "SR_Flag" IS NULL) AS BIGINT) AS "SR_Flag", CAST(count(*) FILTER (WHERE "Affiliated_base_number" IS NULL) AS BIGINT) AS "Affiliated_base_number" FROM fhv_trips GROUP BY source_file
) UNPIVOT (n_nulls FOR column_name IN ("dispatching_base_num", "pickup_datetime", "dropOff_datetime", "PUlocationID", "DOlocationID", "SR_Flag", "Affiliated_base_number"))
UNION ALL
SELECT 'fhvhv' AS category, source_file, column_name, n_rows, n_nulls FROM (
  SELECT source_file, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE "hvfhs_license_num" IS NULL) AS BIGINT) AS "hvfhs_license_num", CAST(count(*) FILTER (WHERE "dispatching_base_num" IS NULL) AS BIGINT) AS "dispatching_base_num", CAST(count(*) FILTER (WHERE "originating_base_num" IS NULL) AS BIGINT) AS "originating_base_num", CAST(count(*) FILTER (WHERE "request_datetime" IS NULL) AS BIGINT) AS "request_datetime", CAST(count(*) FILTER (WHERE "on_scene_datetime" IS NULL) AS BIGINT) AS "on_scene_datetime", CAST(count(*) FILTER (WHERE "pickup_datetime" IS NULL) AS BIGINT) AS "pickup_datetime", CAST(count(*) FILTER (WHERE "dropoff_datetime" IS NULL) AS BIGINT) AS "dropoff_datetime", CAST(count(*) FILTER (WHERE "PULocationID" IS NULL) AS BIGINT) AS "PULocationID", CAST(count(*) FILTER (WHERE "DOLocationID" IS NULL) AS BIGINT) AS "DOLocationID", CAST(count(*) FILTER (WHERE "trip_miles" IS NULL) AS BIGINT) AS "trip_miles", CAST(count(*) FILTER (WHERE "trip_time" IS NULL) AS BIGINT) AS "trip_time", CAST(count(*) FILTER (WHERE "base_passenger_fare" IS NULL) AS BIGINT) AS "base_passenger_fare", CAST(count(*) FILTER (WHERE "tolls" IS NULL) AS BIGINT) AS "tolls", CAST(count(*) FILTER (WHERE "bcf" IS NULL) AS BIGINT) AS "bcf", CAST(count(*) FILTER (WHERE "sales_tax" IS NULL) AS BIGINT) AS "sales_tax", CAST(count(*) FILTER (WHERE "congestion_surcharge" IS NULL) AS BIGINT) AS "congestion_surcharge", CAST(count(*) FILTER (WHERE "airport_fee" IS NULL) AS BIGINT) AS "airport_fee", CAST(count(*) FILTER (WHERE "tips" IS NULL) AS BIGINT) AS "tips", CAST(count(*) FILTER (WHERE "driver_pay" IS NULL) AS BIGINT) AS "driver_pay", CAST(count(*) FILTER (WHERE "shared_request_flag" IS NULL) AS BIGINT) AS "shared_request_flag", CAST(count(*) FILTER (WHERE "shared_match_flag" IS NULL) AS BIGINT) AS "shared_match_flag", CAST(count(*) FILTER (WHERE "access_a_ride_flag" IS NULL) AS BIGINT) AS "access_a_ride_flag", CAST(count(*) FILTER (WHERE "wav_request_flag" IS NULL) AS BIGINT) AS "wav_request_flag", CAST(count(*) FILTER (WHERE "wav_match_flag" IS NULL) AS BIGINT) AS "wav_match_flag", CAST(count(*) FILTER (WHERE "cbd_congestion_fee" IS NULL) AS BIGINT) AS "cbd_congestion_fee" FROM fhvhv_trips GROUP BY source_file
) UNPIVOT (n_nulls FOR column_name IN ("hvfhs_license_num", "dispatching_base_num", "originating_base_num", "request_datetime", "on_scene_datetime", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "trip_miles", "trip_time", "base_passenger_fare", "tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee", "tips", "driver_pay", "shared_request_flag", "shared_match_flag", "access_a_ride_flag", "wav_request_flag", "wav_match_flag", "cbd_congestion_fee"))
