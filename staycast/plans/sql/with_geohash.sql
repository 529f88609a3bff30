SELECT reading_id, left(fine_geohash, 5) AS geohash, left(fine_geohash, 9) AS geohash_9
FROM weather_readings LEFT JOIN geohashes USING (lat, lng)
