SELECT "precision", count(*) AS pairs, avg(km) AS mean_km,
       list(km ORDER BY km)[(count(*) * 50 + 99) // 100] AS median_km,
       list(km ORDER BY km)[(count(*) * 95 + 99) // 100] AS p95_km, max(km) AS max_km
FROM (SELECT "precision",
             2 * 6371 * asin(sqrt(least(1, sin(radians(latitude - lat) / 2) ^ 2
                 + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lng) / 2) ^ 2))) AS km
      FROM matches JOIN located_hotels USING (hotel_id))
GROUP BY "precision"
