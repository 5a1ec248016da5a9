WITH t AS (SELECT *, date_diff('second', request_datetime, pickup_datetime) AS wait FROM fhvhv_trips)
SELECT hvfhs_license_num, strftime(pickup_datetime, '%Y-%m') AS pickup_month, CAST(count(*) AS BIGINT) AS n_trips,
       CAST(count(*) FILTER (WHERE wait < 0) AS BIGINT) AS n_negative, avg(wait) FILTER (WHERE wait >= 0) AS avg_wait_seconds,
       CAST(count(on_scene_datetime) AS BIGINT) AS n_on_scene
FROM t GROUP BY 1, 2
