SELECT hotel_id, weather_date, count(*) AS readings, avg(avg_tmpr_c) AS mean_c, min(avg_tmpr_c) AS min_c,
       max(avg_tmpr_c) AS max_c, max("precision") AS best_precision
FROM (SELECT DISTINCT record_id, hotel_id, weather_date, avg_tmpr_c, "precision" FROM feed_matches)
WHERE hotel_id IS NOT NULL AND weather_date IS NOT NULL AND avg_tmpr_c IS NOT NULL
GROUP BY ALL
