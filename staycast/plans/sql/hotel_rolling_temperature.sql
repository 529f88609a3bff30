SELECT *, (count(*) OVER last_week)::INTEGER AS days_7, avg(mean_c) OVER last_week AS mean_7_c
FROM (SELECT hotel_id, weather_date, avg(avg_tmpr_c) AS mean_c FROM received GROUP BY ALL)
WINDOW last_week AS (PARTITION BY hotel_id ORDER BY weather_date RANGE INTERVAL 6 DAYS PRECEDING)
