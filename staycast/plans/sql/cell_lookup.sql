SELECT reading_id, left(readings.geohash, 4) AS cell, count(hotel_id) AS hotel_count,
       coalesce(string_agg(hotel_id, ',' ORDER BY hotel_id), '') AS hotel_ids
FROM readings LEFT JOIN hotels ON left(readings.geohash, 4) = left(hotels.geohash, 4)
GROUP BY ALL
