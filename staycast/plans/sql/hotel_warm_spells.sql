WITH warm AS (SELECT hotel_id, weather_date, max(avg_tmpr_c) AS high_c FROM received GROUP BY ALL HAVING high_c >= 25)
SELECT hotel_id, min(weather_date) AS spell_start, max(weather_date) AS spell_end, count(*)::INTEGER AS days,
       max(high_c) AS peak_c
FROM (SELECT *, weather_date - (row_number() OVER (PARTITION BY hotel_id ORDER BY weather_date))::INTEGER AS run
      FROM warm)
GROUP BY hotel_id, run HAVING count(*) >= 3
