SELECT hotel_id, name, country, city, address, latitude, longitude, geohash, changed_at FROM updated_hotels
