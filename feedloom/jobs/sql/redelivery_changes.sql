WITH rows AS (
  SELECT VendorID AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, source_file, file_row, fare_amount,
         regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS file_month
  FROM yellow_trips
), spans AS (
  SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, min(file_month) AS first_file_month, max(file_month) AS last_file_month
  FROM rows GROUP BY 1, 2, 3 HAVING count(DISTINCT source_file) > 1
), first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime ORDER BY file_month ASC, file_row DESC) AS rn FROM rows) WHERE rn = 1
), final AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime ORDER BY file_month DESC, file_row DESC) AS rn FROM rows) WHERE rn = 1
)
SELECT s.vendor_id, s.tpep_pickup_datetime, s.tpep_dropoff_datetime, s.first_file_month, s.last_file_month,
       f.fare_amount AS first_fare, l.fare_amount AS final_fare, l.fare_amount IS DISTINCT FROM f.fare_amount AS fare_changed
FROM spans s
JOIN first f USING (vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime)
JOIN final l USING (vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime)
