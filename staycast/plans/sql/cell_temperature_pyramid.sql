SELECT cell, weather_date, length(cell)::INTEGER AS "precision", count(*) AS readings,
       avg(avg_tmpr_c) AS mean_c, min(avg_tmpr_c) AS min_c, max(avg_tmpr_c) AS max_c
FROM (SELECT *, left(geohash, unnest([5, 4, 3])) AS cell FROM temperatures)
GROUP BY ALL
