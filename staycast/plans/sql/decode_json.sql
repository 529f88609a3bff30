SELECT * EXCLUDE (value, sent_at) FROM typed_weather
