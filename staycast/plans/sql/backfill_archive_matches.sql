SELECT reading_id, hotel_id, "precision", matches.geohash, hotel_geohash, wthr_date, avg_tmpr_c, name AS hotel_name
FROM matches JOIN hotels USING (hotel_id)
