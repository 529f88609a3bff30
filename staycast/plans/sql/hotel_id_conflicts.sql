WITH usable AS (SELECT * FROM hotel_documents WHERE hotel_id IS NOT NULL AND hotel_geohash IS NOT NULL),
totals AS (
    SELECT hotel_id, sum(copies)::BIGINT AS records, count(*) AS documents, count(DISTINCT hotel_geohash) AS geohashes
    FROM usable GROUP BY hotel_id
),
spellings AS (
    SELECT hotel_id, field, count(*) AS present, count(DISTINCT canonical) AS variants
    FROM usable JOIN hotel_fields ON record_id = document_id GROUP BY ALL
)
SELECT totals.*, string_agg(field, ',' ORDER BY field) AS differing_fields
FROM totals JOIN spellings USING (hotel_id)
WHERE variants > 1 OR present < documents
GROUP BY ALL
