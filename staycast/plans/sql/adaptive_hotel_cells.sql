SELECT hotel_id, cell, hotel_count
FROM (SELECT *, count(*) OVER (PARTITION BY cell) AS hotel_count
      FROM (SELECT hotel_id, left(fine_geohash, unnest(range(3, 9))) AS cell FROM located_hotels))
WHERE hotel_count <= 10 OR length(cell) = 8
QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY length(cell)) = 1
