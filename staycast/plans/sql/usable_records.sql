SELECT 'weather' AS source, record_id, key, value FROM valid_weather
UNION ALL
SELECT source, record_id, key, value FROM objects JOIN fields USING (source, record_id)
WHERE source = 'hotel' AND field = 'geohash' AND kind = 'string' AND length(text) >= 4
