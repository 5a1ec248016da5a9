SELECT hvfhs_license_num, pickup_month, n_trips, n_shared_requests, n_matched,
       CASE WHEN n_shared_requests > 0 THEN n_matched / n_shared_requests END AS match_rate
FROM (SELECT hvfhs_license_num, strftime(pickup_datetime, '%Y-%m') AS pickup_month, CAST(count(*) AS BIGINT) AS n_trips,
             CAST(count(*) FILTER (WHERE shared_request_flag = 'Y') AS BIGINT) AS n_shared_requests,
             CAST(count(*) FILTER (WHERE shared_request_flag = 'Y' AND shared_match_flag = 'Y') AS BIGINT) AS n_matched
      FROM fhvhv_trips GROUP BY 1, 2)
