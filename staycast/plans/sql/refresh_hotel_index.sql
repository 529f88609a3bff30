WITH earlier AS (
    SELECT cell, hotel_id, (name, country, city, address, latitude, longitude, geohash) AS content
    FROM entries JOIN hotels USING (hotel_id)
),
later AS (
    SELECT cell, hotel_id, (name, country, city, address, latitude, longitude, geohash) AS content
    FROM all_entries JOIN updated_hotels USING (hotel_id) WHERE edition = 'updated'
)
SELECT cell, hotel_id,
       CASE WHEN earlier.content IS NULL THEN 'add' WHEN later.content IS NULL THEN 'remove'
            ELSE 'update' END AS action,
       coalesce(remaining, 0) AS hotels_after
FROM earlier FULL JOIN later USING (cell, hotel_id)
LEFT JOIN (SELECT cell, count(*) AS remaining FROM later GROUP BY cell) USING (cell)
WHERE earlier.content IS DISTINCT FROM later.content
