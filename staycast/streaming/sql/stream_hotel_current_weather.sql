SELECT hotel_id, reading_id, weather_date, "precision", avg_tmpr_c
FROM received
QUALIFY row_number() OVER (PARTITION BY hotel_id
                           ORDER BY weather_date DESC, "precision" DESC, sent_at DESC, reading_id DESC) = 1
