WITH regional AS (SELECT reading_id, left(geohash, 3) AS cell, weather_date, avg_tmpr_c FROM temperatures)
SELECT reading_id, cell, weather_date, median_c, avg_tmpr_c - median_c AS deviation_c, group_readings
FROM regional
JOIN (SELECT cell, weather_date, list(avg_tmpr_c ORDER BY avg_tmpr_c)[(count(*) + 1) // 2] AS median_c,
             count(*) AS group_readings
      FROM regional GROUP BY ALL) USING (cell, weather_date)
WHERE group_readings >= 3 AND abs(deviation_c) > 10
