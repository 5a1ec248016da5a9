WITH z AS (SELECT DISTINCT CAST(LocationID AS DOUBLE) AS id FROM taxi_zones WHERE LocationID IS NOT NULL),
t AS (
  SELECT source_file,
    NOT coalesce(VendorID IN (1, 2, 6, 7), false) AS vendor,
    NOT coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false) AS times,
    NOT coalesce(trip_distance IS NOT NULL AND trip_distance >= 0, false) AS distance,
    NOT coalesce(fare_amount >= 0 OR payment_type IN (3, 4), false) AS fare,
    NOT (CAST(PULocationID AS DOUBLE) IN (SELECT id FROM z) AND CAST(DOLocationID AS DOUBLE) IN (SELECT id FROM z)) AS zones,
    NOT coalesce(store_and_fwd_flag IS NULL OR store_and_fwd_flag IN ('Y', 'N'), false) AS flag
  FROM yellow_trips
), per_file AS (
  SELECT source_file, count(*) AS n_rows,
    sum(vendor::INT) AS vendor, sum(times::INT) AS times, sum(distance::INT) AS distance, sum(fare::INT) AS fare,
    sum(zones::INT) AS zones, sum(flag::INT) AS flag,
    sum((vendor OR times OR distance OR fare OR zones OR flag)::INT) AS "all"
  FROM t GROUP BY source_file
)
SELECT source_file, rule, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_broken AS BIGINT) AS n_broken
FROM per_file UNPIVOT (n_broken FOR rule IN (vendor, times, distance, fare, zones, flag, "all"))
