SELECT hotel_id, count(*) AS missed_readings,
       count(*) FILTER (reading_id NOT IN (SELECT reading_id FROM matches)) AS dropped_readings,
       min(distance_km) AS min_km
FROM readings
JOIN (SELECT * FROM distances WHERE distance_km <= 10
      QUALIFY row_number() OVER (PARTITION BY lat, lng ORDER BY round(distance_km * 1000), hotel_id) = 1)
    USING (lat, lng)
ANTI JOIN matches USING (reading_id, hotel_id)
GROUP BY hotel_id
