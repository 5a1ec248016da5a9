SELECT pickup_month, hvfhs_license_num, n_trips, n_trips / sum(n_trips) OVER (PARTITION BY pickup_month) AS share, driver_pay_cents
FROM (SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month, hvfhs_license_num, CAST(count(*) AS BIGINT) AS n_trips, CAST(sum(CAST(round(driver_pay * 100) AS BIGINT)) AS BIGINT) AS driver_pay_cents
      FROM fhvhv_trips GROUP BY 1, 2)
