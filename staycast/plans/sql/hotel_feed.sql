SELECT record_id, key, value, sent_at FROM hotel_records
