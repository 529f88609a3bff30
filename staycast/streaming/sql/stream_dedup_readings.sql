SELECT DISTINCT key, value AS weather_value, geohash, "precision", forecasts
FROM valid_weather JOIN feed_outcomes USING (record_id)
