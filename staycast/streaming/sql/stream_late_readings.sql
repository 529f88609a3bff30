SELECT geohash AS cell, weather_date, count(*) AS late_readings,
       max(sent_date - weather_date - 1)::INTEGER AS max_days_late, max(sent_at) AS last_sent_at
FROM valid_weather WHERE sent_date > weather_date + 1
GROUP BY ALL
