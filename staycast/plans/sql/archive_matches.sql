SELECT reading_id, hotel_id, "precision" FROM matches
