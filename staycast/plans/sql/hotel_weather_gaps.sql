WITH missing AS (
    SELECT hotel_id, DATE '2023-05-01' + unnest(range(92))::INTEGER AS weather_date FROM hotels
    EXCEPT SELECT hotel_id, weather_date FROM received
)
SELECT hotel_id, min(weather_date) AS gap_start, max(weather_date) AS gap_end, count(*)::INTEGER AS days
FROM (SELECT *, weather_date - (row_number() OVER (PARTITION BY hotel_id ORDER BY weather_date))::INTEGER AS run
      FROM missing)
GROUP BY hotel_id, run
