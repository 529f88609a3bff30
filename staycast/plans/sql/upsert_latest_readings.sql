SELECT reading_id, lat, lng, weather_date, avg_tmpr_f, avg_tmpr_c, sent_at,
       count(*) OVER (PARTITION BY lat, lng, weather_date) AS versions
FROM readings WHERE weather_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lat, lng, weather_date ORDER BY sent_at DESC, reading_id DESC) = 1
