SELECT window_start, count(*) AS records, count(geohash) AS "valid", count(forecasts) AS "matched",
       coalesce(sum(forecasts), 0)::BIGINT AS forecasts, count(forecasts) / nullif(count(geohash), 0) AS match_rate
FROM (SELECT record_id, time_bucket(INTERVAL 15 MINUTES, sent_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM weather_records)
LEFT JOIN valid_weather USING (record_id) LEFT JOIN feed_outcomes USING (record_id)
GROUP BY window_start
