WITH days AS (
    SELECT geohash AS cell, weather_date, avg_tmpr_c, count(*) AS hotel_count
    FROM received GROUP BY reading_id, sent_at, geohash, weather_date, avg_tmpr_c
    QUALIFY row_number() OVER (PARTITION BY geohash, weather_date ORDER BY sent_at DESC, reading_id DESC) = 1
)
SELECT today.cell, today.weather_date, yesterday.avg_tmpr_c AS previous_c, today.avg_tmpr_c AS current_c,
       today.hotel_count
FROM days AS today
JOIN days AS yesterday ON today.cell = yesterday.cell AND today.weather_date = yesterday.weather_date + 1
WHERE abs(current_c - previous_c) > 8
