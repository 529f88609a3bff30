WITH typed_hotels AS (
    SELECT record_id AS document_id, max(text) FILTER (field = 'name') AS hotel_name,
           max(text) FILTER (field = 'longitude') AS hotel_longitude,
           max(text) FILTER (field = 'latitude') AS hotel_latitude,
           max(text) FILTER (field = 'address') AS hotel_address,
           max(text) FILTER (field = 'city') AS hotel_city, max(text) FILTER (field = 'country') AS hotel_country
    FROM hotel_fields GROUP BY record_id
)
SELECT DISTINCT record_id, key, lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day, geohash,
       hotel_geohash, hotel_id, typed_hotels.* EXCLUDE (document_id), "precision"
FROM feed_matches JOIN typed_hotels USING (document_id)
