SELECT left(geohash, 3) AS cell, count(*) AS readings, count(DISTINCT (lat, lng)) AS sites,
       min(weather_date) AS first_date, max(weather_date) AS last_date,
       count(*) / (SELECT count(*) FROM readings) AS share
FROM readings ANTI JOIN matches USING (reading_id)
GROUP BY 1
