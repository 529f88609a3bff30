SELECT country, year_month,
       (row_number() OVER (PARTITION BY country, year_month ORDER BY swing_c DESC, hotel_id))::INTEGER AS place,
       hotel_id, min_c, max_c, swing_c
FROM (SELECT country, year_month, hotel_id, min(avg_tmpr_c) AS min_c, max(avg_tmpr_c) AS max_c,
             round(max(avg_tmpr_c) - min(avg_tmpr_c), 1) AS swing_c
      FROM received WHERE country IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10
