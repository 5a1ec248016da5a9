SELECT zone_key, CAST(count(DISTINCT LocationID) AS INTEGER) AS n_ids, list_sort(list(DISTINCT LocationID)) AS location_ids
FROM (SELECT lower(regexp_replace(nfc_normalize(Zone), '^\s+|\s+$', '', 'g')) AS zone_key, LocationID FROM taxi_zones WHERE Zone IS NOT NULL)
GROUP BY zone_key HAVING count(DISTINCT LocationID) > 1
