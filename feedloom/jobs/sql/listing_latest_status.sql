WITH probes AS (
  SELECT split_part(url, '?', 1) AS object_url, * FROM tripdata_listing
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY object_url ORDER BY probed_at DESC, status_code ASC) AS rn FROM probes
)
SELECT r.object_url, CAST(s.n_probes AS INTEGER) AS n_probes, r.status_code, r.content_length, r.last_modified,
       s.last_probed_at, s.ever_failed
FROM ranked r
JOIN (SELECT object_url, count(*) AS n_probes, max(probed_at) AS last_probed_at,
             bool_or(NOT (status_code BETWEEN 200 AND 299)) AS ever_failed
      FROM probes GROUP BY object_url) s ON s.object_url = r.object_url
WHERE r.rn = 1
