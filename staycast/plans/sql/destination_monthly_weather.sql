WITH scoped AS (
    SELECT scope, IF(scope = 'world', NULL, country) AS country, IF(scope = 'city', city, NULL) AS city,
           year_month, hotel_id, reading_id, avg_tmpr_c
    FROM (SELECT *, unnest(['city', 'country', 'world']) AS scope FROM received)
)
SELECT scope, country, city, year_month, count(DISTINCT hotel_id) AS hotel_count,
       count(DISTINCT reading_id) AS readings, avg(avg_tmpr_c) FILTER (turn = 1) AS mean_c
FROM (SELECT *, row_number() OVER (PARTITION BY scope, country, city, reading_id) AS turn FROM scoped)
GROUP BY ALL
