WITH p AS (
  SELECT split_part(url, '?', 1) AS object_url, probed_at, content_length, last_modified
  FROM tripdata_listing WHERE status_code BETWEEN 200 AND 299
), per AS (
  SELECT object_url, count(*) AS n,
         count(DISTINCT (coalesce(CAST(content_length AS VARCHAR), ''), coalesce(CAST(last_modified AS VARCHAR), ''))) AS versions,
         arg_min((content_length, last_modified), (probed_at, content_length, last_modified)) AS f,
         arg_max((content_length, last_modified), (probed_at, content_length, last_modified)) AS l
  FROM p GROUP BY object_url
)
SELECT object_url, CAST(n AS INTEGER) AS n_success, f[1] AS first_length, l[1] AS last_length,
       f[2] AS first_modified, l[2] AS last_modified, l[1] < f[1] AS shrunk
FROM per WHERE n > 1 AND versions > 1
