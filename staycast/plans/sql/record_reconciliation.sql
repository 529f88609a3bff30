SELECT (weather_records.sent_at AT TIME ZONE 'UTC')::DATE AS sent_date, count(*) AS records,
       count(*) - count(geohash) AS rejected, count(geohash) - count("precision") AS unmatched,
       count(*) FILTER ("precision" = 5) AS matched_5, count(*) FILTER ("precision" = 4) AS matched_4,
       count(*) FILTER ("precision" = 3) AS matched_3, coalesce(sum(forecasts), 0)::BIGINT AS forecasts
FROM weather_records LEFT JOIN valid_weather USING (record_id) LEFT JOIN feed_outcomes USING (record_id)
GROUP BY 1
