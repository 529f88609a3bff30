WITH steps AS (
    SELECT * FROM history QUALIFY row_number() OVER (PARTITION BY hotel_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT hotel_id, (count(*) FILTER (NOT deleted) OVER in_order)::INTEGER AS version, changed_at AS valid_from,
       lead(changed_at) OVER in_order AS valid_to, name, country, city, address, latitude, longitude, geohash
FROM steps
WINDOW in_order AS (PARTITION BY hotel_id ORDER BY changed_at NULLS FIRST)
QUALIFY NOT deleted
