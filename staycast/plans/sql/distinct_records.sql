SELECT record_id, copies,
       max(text) FILTER (field = 'id') AS id, max(text) FILTER (field = 'name') AS name,
       max(text) FILTER (field = 'longitude') AS longitude, max(text) FILTER (field = 'latitude') AS latitude,
       max(text) FILTER (field = 'address') AS address, max(text) FILTER (field = 'city') AS city,
       max(text) FILTER (field = 'country') AS country, max(text) FILTER (field = 'geohash') AS geohash,
       (count(*) FILTER (field <> 'geohash') - 7)::INTEGER AS other_fields
FROM hotel_documents JOIN hotel_fields ON record_id = document_id
GROUP BY record_id, copies
