SELECT hotel_id, weather_date, count(*) AS sites, sum(mean_c * weight) / sum(weight) AS temperature_c
FROM (SELECT lat, lng, weather_date, avg(avg_tmpr_c) AS mean_c FROM temperatures GROUP BY ALL)
JOIN (SELECT *, 1 / greatest(distance_km, 0.1) ^ 2 AS weight FROM distances WHERE distance_km <= 25) USING (lat, lng)
GROUP BY ALL
