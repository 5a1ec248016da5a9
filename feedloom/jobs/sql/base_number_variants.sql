SELECT base_num, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT dispatching_base_num) AS INTEGER) AS n_spellings,
       CAST(count(*) FILTER (WHERE aff IS NOT NULL AND aff <> base_num) AS BIGINT) AS n_affiliated_other
FROM (SELECT dispatching_base_num, upper(regexp_replace(dispatching_base_num, '^\s+|\s+$', '', 'g')) AS base_num,
             upper(regexp_replace(Affiliated_base_number, '^\s+|\s+$', '', 'g')) AS aff FROM fhv_trips)
GROUP BY base_num
