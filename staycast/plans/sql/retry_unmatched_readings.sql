SELECT record_id, geohash, "precision", coalesce(forecasts, 0) AS forecasts
FROM valid_weather LEFT JOIN feed_outcomes USING (record_id)
WHERE record_id NOT IN (SELECT record_id FROM feed_candidates WHERE known_at < TIMESTAMPTZ '2023-09-01 00:00:00+00')
