SELECT record_id, hotel_id, hotel_geohash, known_at, "precision"
FROM feed_candidates WHERE known_at <= sent_at
QUALIFY "precision" = max("precision") OVER (PARTITION BY record_id)
