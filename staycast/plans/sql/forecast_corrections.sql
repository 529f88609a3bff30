SELECT reading_id, hotel_id,
       CASE WHEN precision_before IS NULL THEN 'add' WHEN precision_after IS NULL THEN 'retract'
            ELSE 'regrade' END AS action,
       precision_before, precision_after
FROM (SELECT reading_id, hotel_id, max("precision") FILTER (edition = 'stored') AS precision_before,
             max("precision") FILTER (edition = 'updated') AS precision_after
      FROM all_matches GROUP BY ALL)
WHERE precision_before IS DISTINCT FROM precision_after
