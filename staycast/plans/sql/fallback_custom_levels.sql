SELECT reading_id, hotel_id, length(cell)::INTEGER AS "precision", cell
FROM (SELECT reading_id, left(fine_geohash, unnest(range(3, 8))) AS cell FROM readings)
JOIN (SELECT hotel_id, left(fine_geohash, unnest(range(3, 8))) AS cell FROM located_hotels) USING (cell)
QUALIFY length(cell) = max(length(cell)) OVER (PARTITION BY reading_id)
