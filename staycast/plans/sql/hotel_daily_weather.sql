SELECT hotel_id, weather_date, "precision", count(*) AS readings,
       avg(avg_tmpr_c) AS mean_c, min(avg_tmpr_c) AS min_c, max(avg_tmpr_c) AS max_c
FROM received GROUP BY hotel_id, weather_date, "precision"
QUALIFY "precision" = max("precision") OVER (PARTITION BY hotel_id, weather_date)
