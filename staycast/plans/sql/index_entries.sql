SELECT cell, hotel_id, hotel_geohash FROM entries
