SELECT reading_id, hotel_id, distance_km
FROM readings
LEFT JOIN (SELECT * FROM distances WHERE distance_km <= 150
           QUALIFY row_number() OVER (PARTITION BY lat, lng ORDER BY round(distance_km * 1000), hotel_id) = 1)
    USING (lat, lng)
