SELECT left(geohash, "precision") AS cell, "precision", count(DISTINCT reading_id) AS readings,
       count(DISTINCT hotel_id) AS hotel_count, count(*) AS forecasts, count(*) / sum(count(*)) OVER () AS share,
       rank() OVER (ORDER BY count(*) DESC) AS volume_rank
FROM matches GROUP BY 1, 2
