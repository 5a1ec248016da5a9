SELECT request_id, CAST(i - 1 AS INTEGER) AS list_idx, categories[i] AS value
FROM (SELECT request_id, categories, unnest(generate_series(1, len(categories))) AS i
      FROM load_requests WHERE categories IS NOT NULL AND len(categories) > 0)
