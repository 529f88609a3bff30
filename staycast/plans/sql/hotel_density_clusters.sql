WITH RECURSIVE neighbors AS MATERIALIZED (
    SELECT own.hotel_id, distances.hotel_id AS other_id
    FROM located_hotels AS own JOIN distances ON lat = latitude AND lng = longitude
    WHERE distance_km <= 1
),
core AS MATERIALIZED (SELECT hotel_id FROM neighbors GROUP BY hotel_id HAVING count(*) - 1 >= 3),
reachable AS (
    SELECT hotel_id AS other_id, hotel_id AS origin FROM core
    UNION SELECT hotel_id, origin FROM reachable JOIN neighbors USING (other_id) JOIN core USING (hotel_id)
)
SELECT hotel_id,
       CASE WHEN hotel_id IN (FROM core) THEN 'core' WHEN min(origin) IS NULL THEN 'noise' ELSE 'border' END AS role,
       min(origin) AS cluster_id
FROM neighbors LEFT JOIN (SELECT other_id, min(origin) AS origin FROM reachable GROUP BY ALL) USING (other_id)
GROUP BY hotel_id
