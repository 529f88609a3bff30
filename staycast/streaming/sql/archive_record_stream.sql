SELECT record_id, key, value, sent_at, (sent_at AT TIME ZONE 'UTC')::DATE AS sent_date FROM weather_records
