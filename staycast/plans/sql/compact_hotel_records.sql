SELECT id.text AS hotel_id, record_id, sent_at, value, count(*) OVER (PARTITION BY id.text) - 1 AS superseded
FROM objects JOIN fields AS id USING (source, record_id) JOIN fields AS place USING (source, record_id)
WHERE source = 'hotel' AND id.field = 'Id' AND json_type(id.content) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
  AND place.field = 'geohash' AND place.kind = 'string' AND length(place.text) >= 4
QUALIFY row_number() OVER (PARTITION BY id.text ORDER BY sent_at DESC, record_id DESC) = 1
