SELECT reading_id, hotel_id, distance_km FROM readings JOIN distances USING (lat, lng) WHERE distance_km <= 5
