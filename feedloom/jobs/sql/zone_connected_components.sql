WITH RECURSIVE y AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime
                                 ORDER BY regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) DESC, file_row DESC) AS rn
    FROM yellow_trips) WHERE rn = 1
), links AS (
  SELECT least(PULocationID, DOLocationID) AS a, greatest(PULocationID, DOLocationID) AS b
  FROM y WHERE PULocationID <> DOLocationID GROUP BY 1, 2 HAVING count(*) >= 20
), edges AS (
  SELECT a AS src, b AS dst FROM links UNION SELECT b, a FROM links
), reach(node, comp) AS (
  SELECT src, src FROM edges
  UNION
  SELECT e.dst, r.comp FROM reach r JOIN edges e ON e.src = r.node
)
SELECT CAST(node AS INTEGER) AS zone_id, CAST(min(comp) AS INTEGER) AS component_id FROM reach GROUP BY node
