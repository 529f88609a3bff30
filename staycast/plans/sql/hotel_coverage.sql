SELECT hotel_id, count(*) FILTER ("precision" = 5) AS readings_5, count(*) FILTER ("precision" = 4) AS readings_4,
       count(*) FILTER ("precision" = 3) AS readings_3, count(reading_id) - count("precision") AS hidden_readings,
       count(DISTINCT matches.weather_date) AS days
FROM hotels
LEFT JOIN readings ON left(readings.geohash, 3) = IF(length(hotels.geohash) >= 4, left(hotels.geohash, 3), NULL)
LEFT JOIN matches USING (reading_id, hotel_id)
GROUP BY hotel_id
