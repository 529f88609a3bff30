SELECT hotel_id,
       (row_number() OVER (PARTITION BY hotel_id ORDER BY round(distance_km * 1000), lat, lng))::INTEGER AS place,
       lat, lng, distance_km, sites.readings
FROM distances JOIN (SELECT lat, lng, count(*) AS readings FROM readings GROUP BY ALL) AS sites USING (lat, lng)
WHERE distance_km <= 150
QUALIFY place <= 3
