WITH surrounded AS (
    SELECT record_id, feed.key, coalesce(syntax_error, 'bad_coordinates') AS reason,
           last_value(place IGNORE NULLS) OVER (sender ROWS UNBOUNDED PRECEDING) AS earlier,
           first_value(place IGNORE NULLS) OVER (sender ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS later
    FROM feed LEFT JOIN (SELECT record_id, [lat, lng] AS place FROM valid_weather) USING (record_id)
    WHERE source = 'weather'
    WINDOW sender AS (PARTITION BY feed.key ORDER BY sent_at, record_id)
    QUALIFY place IS NULL
),
placed AS (
    SELECT record_id, key, reason,
           coalesce(reason = 'bad_coordinates' AND key <> '' AND earlier = later, false) AS recovered,
           IF(recovered, earlier[1], NULL) AS lat, IF(recovered, earlier[2], NULL) AS lng
    FROM surrounded
),
located AS (SELECT placed.*, left(fine_geohash, 5) AS geohash FROM placed LEFT JOIN geohashes USING (lat, lng)),
outcomes AS (SELECT DISTINCT geohash, "precision", forecasts FROM valid_weather JOIN feed_outcomes USING (record_id))
SELECT located.*, "precision", coalesce(forecasts, 0) AS forecasts FROM located LEFT JOIN outcomes USING (geohash)
