SELECT cell, chunk, hotel_count, string_agg(hotel_id, ',' ORDER BY hotel_id) AS hotel_ids
FROM (SELECT *, (row_number() OVER (PARTITION BY cell ORDER BY hotel_id) - 1) // 1000 AS chunk,
             count(*) OVER (PARTITION BY cell) AS hotel_count
      FROM entries)
GROUP BY ALL
