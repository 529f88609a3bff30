SELECT reading_id, geohash, coalesce(matches."precision", 3) AS "precision",
       left(geohash, coalesce(matches."precision", 3)) AS cell, count(hotel_id) AS hotel_count,
       coalesce(string_agg(hotel_id, ',' ORDER BY hotel_id), '') AS hotel_ids
FROM readings LEFT JOIN matches USING (reading_id, geohash)
GROUP BY ALL
