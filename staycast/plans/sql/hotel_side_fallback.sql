SELECT hotel_id, weather_date, "precision", count(*) AS readings, avg(avg_tmpr_c) AS mean_c
FROM (SELECT hotel_id, weather_date, avg_tmpr_c,
             CASE WHEN t.geohash = h.geohash THEN 5 WHEN left(t.geohash, 4) = left(h.geohash, 4) THEN 4 ELSE 3 END
                 AS "precision"
      FROM temperatures AS t JOIN hotels AS h ON left(t.geohash, 3) = left(h.geohash, 3) AND length(h.geohash) >= 4)
GROUP BY hotel_id, weather_date, "precision"
QUALIFY "precision" = max("precision") OVER (PARTITION BY hotel_id, weather_date)
