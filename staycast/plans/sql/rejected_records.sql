SELECT source, record_id, key, value,
       coalesce(syntax_error, IF(source = 'weather', 'bad_coordinates', 'bad_geohash')) AS reason
FROM feed
ANTI JOIN (SELECT 'weather' AS source, record_id FROM valid_weather
           UNION ALL
           SELECT source, record_id FROM fields
           WHERE source = 'hotel' AND field = 'geohash' AND kind = 'string' AND length(text) >= 4)
    USING (source, record_id)
