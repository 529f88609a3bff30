-- Views that the other statements build on.
WITH RECURSIVE

-- The raw feeds. DuckDB's parser also accepts NaN and trailing commas, which JSON does not.
feed AS (
    SELECT *,
           CASE WHEN value IS NULL THEN 'null_value'
                WHEN regexp_full_match(value, '[ \t\r\n]*') THEN 'blank'
                WHEN NOT json_valid(value)
                  OR regexp_matches(regexp_replace(value, '"(\\.|[^"\\])*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
                THEN 'malformed'
                WHEN NOT regexp_matches(value, '^\s*\{') THEN 'not_object'
           END AS syntax_error
    FROM (SELECT 'weather' AS source, * FROM weather_records UNION ALL SELECT 'hotel', * FROM hotel_records)
),
objects AS MATERIALIZED (SELECT * EXCLUDE (syntax_error) FROM feed WHERE syntax_error IS NULL),
fields AS MATERIALIZED (
    SELECT *,
           CASE json_type(content) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind,
           content ->> '$' AS text,
           CASE WHEN regexp_full_match(text, ' *-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
                THEN TRY_CAST(trim(text) AS DOUBLE) END AS number
    FROM (SELECT source, record_id, member.key AS field, arg_max(member.value, member.id) AS content
          FROM objects, json_each(objects.value) AS member
          GROUP BY ALL)
),
typed_weather AS (
    SELECT record_id, key, value, sent_at,
           max(number) FILTER (field = 'lng' AND isfinite(number)) AS lng,
           max(number) FILTER (field = 'lat' AND isfinite(number)) AS lat,
           max(number) FILTER (field = 'avg_tmpr_f' AND isfinite(number)) AS avg_tmpr_f,
           max(number) FILTER (field = 'avg_tmpr_c' AND isfinite(number)) AS avg_tmpr_c,
           max(text) FILTER (field = 'wthr_date' AND kind = 'string') AS wthr_date,
           max(whole) FILTER (field = 'year') AS year,
           max(whole) FILTER (field = 'month') AS month,
           max(whole) FILTER (field = 'day') AS day
    FROM objects
    LEFT JOIN (SELECT *, TRY_CAST(regexp_extract(text, '^-?[0-9]+$') AS INTEGER) AS whole FROM fields)
        USING (source, record_id)
    WHERE source = 'weather'
    GROUP BY ALL
),

-- Geohashes of all places that occur, by plain bisection.
places AS (
    SELECT * FROM (SELECT lat, lng FROM weather_readings UNION SELECT lat, lng FROM typed_weather
                   UNION SELECT latitude, longitude FROM hotels UNION SELECT longitude, latitude FROM hotels)
    WHERE isfinite(lat + lng) AND abs(lat) <= 90 AND abs(lng) <= 180
),
bisection AS (
    SELECT lat, lng, 0 AS bits, 0::BIGINT AS code,
           -90::DOUBLE AS south, 90::DOUBLE AS north, -180::DOUBLE AS west, 180::DOUBLE AS east
    FROM places
    UNION ALL
    SELECT lat, lng, bits + 2, code * 4 + IF(lng >= mid_lng, 2, 0) + IF(lat >= mid_lat, 1, 0),
           IF(lat >= mid_lat, mid_lat, south), IF(lat >= mid_lat, north, mid_lat),
           IF(lng >= mid_lng, mid_lng, west), IF(lng >= mid_lng, east, mid_lng)
    FROM (SELECT *, (south + north) / 2 AS mid_lat, (west + east) / 2 AS mid_lng FROM bisection)
    WHERE bits < 50
),
geohashes AS MATERIALIZED (
    SELECT lat, lng,
           array_to_string(['0123456789bcdefghjkmnpqrstuvwxyz'[((code >> (45 - 5 * i)) & 31) + 1]
                            FOR i IN range(10)], '') AS fine_geohash
    FROM bisection WHERE bits = 50
),

-- The enrichment of the raw feeds.
valid_weather AS (
    SELECT *, left(fine_geohash, 5) AS geohash, (sent_at AT TIME ZONE 'UTC')::DATE AS sent_date,
           TRY_CAST(regexp_extract(wthr_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS weather_date
    FROM typed_weather JOIN geohashes USING (lat, lng)
),
renamed AS (SELECT unnest(['Id', 'Name', 'Longitude', 'Latitude', 'Address', 'City', 'Country']) AS field),
hotel_fields AS MATERIALIZED (
    SELECT record_id, field, any_value(kind) AS kind, any_value(text) AS text,
           string_agg(json_array(node.fullkey, IF(node.type IN ('ARRAY', 'OBJECT'), to_json(node.type), node.value))
                      ORDER BY node.fullkey) AS canonical
    FROM (SELECT record_id, lower(field) AS field, kind, text, coalesce(content, 'null') AS content
          FROM objects CROSS JOIN renamed LEFT JOIN fields USING (source, record_id, field)
          WHERE source = 'hotel'
          UNION ALL
          SELECT record_id, field, kind, text, content FROM fields
          WHERE source = 'hotel' AND field NOT IN (SELECT unnest([field, lower(field)]) FROM renamed)),
         json_tree(content) AS node
    GROUP BY record_id, field
),
hotel_documents AS MATERIALIZED (
    SELECT min(record_id) AS document_id, count(*) AS copies, min(sent_at) AS known_at, hotel_id, hotel_geohash
    FROM (SELECT record_id, string_agg(json_array(field, canonical) ORDER BY field) AS document,
                 max(text) FILTER (field = 'id') AS hotel_id,
                 max(text) FILTER (field = 'geohash' AND kind = 'string' AND length(text) >= 4) AS hotel_geohash
          FROM hotel_fields GROUP BY record_id)
    JOIN hotel_records USING (record_id)
    GROUP BY document, hotel_id, hotel_geohash
),
feed_candidates AS (
    SELECT *, CASE WHEN geohash = hotel_geohash THEN 5 WHEN left(geohash, 4) = left(hotel_geohash, 4) THEN 4 ELSE 3 END
                  AS "precision"
    FROM valid_weather JOIN hotel_documents ON left(geohash, 3) = left(hotel_geohash, 3)
),
feed_matches AS (SELECT * FROM feed_candidates QUALIFY "precision" = max("precision") OVER (PARTITION BY record_id)),
feed_outcomes AS (SELECT record_id, "precision", count(*) AS forecasts FROM feed_matches GROUP BY ALL),

-- The typed archive and the directory.
readings AS (
    SELECT *, left(fine_geohash, 5) AS geohash,
           TRY_CAST(regexp_extract(wthr_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS weather_date
    FROM weather_readings JOIN geohashes USING (lat, lng)
),
temperatures AS (SELECT * FROM readings WHERE isfinite(avg_tmpr_c) AND weather_date IS NOT NULL),
located_hotels AS (SELECT hotels.*, fine_geohash FROM hotels JOIN geohashes ON latitude = lat AND longitude = lng),
history AS (SELECT DISTINCT * FROM hotel_changes UNION ALL BY NAME SELECT *, false AS deleted FROM hotels),
updated_hotels AS (
    SELECT * FROM history
    QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
        AND NOT deleted
),
directories AS (
    SELECT 'stored' AS edition, hotel_id, geohash AS hotel_geohash FROM hotels
    UNION ALL SELECT 'updated', hotel_id, geohash FROM updated_hotels
    UNION ALL SELECT 'repaired', hotel_id, coalesce(left(fine_geohash, 5), hotels.geohash)
              FROM hotels LEFT JOIN located_hotels USING (hotel_id)
),
all_entries AS (
    SELECT DISTINCT *, unnest([hotel_geohash, left(hotel_geohash, 4), left(hotel_geohash, 3)]) AS cell
    FROM directories WHERE length(hotel_geohash) >= 4
),
entries AS (SELECT cell, hotel_id, hotel_geohash FROM all_entries WHERE edition = 'stored'),
all_matches AS NOT MATERIALIZED (
    SELECT *, CASE WHEN geohash = hotel_geohash THEN 5 WHEN left(geohash, 4) = left(hotel_geohash, 4) THEN 4 ELSE 3 END
                  AS "precision"
    FROM readings JOIN directories ON left(geohash, 3) = left(hotel_geohash, 3) AND length(hotel_geohash) >= 4
    QUALIFY "precision" = max("precision") OVER (PARTITION BY edition, reading_id)
),
matches AS (SELECT * EXCLUDE (edition) FROM all_matches WHERE edition = 'stored'),
received AS (
    SELECT matches.*, left(wthr_date, 7) AS year_month, country, city
    FROM matches JOIN hotels USING (hotel_id)
    WHERE isfinite(avg_tmpr_c) AND weather_date IS NOT NULL
),

-- Each valid cell's position in the grid of its length.
cell_positions AS (
    SELECT cell,
           sum(bit << ((5 * length(cell) - 1 - i) // 2)) FILTER (i % 2 = 0)::BIGINT AS x,
           sum(bit << ((5 * length(cell) - 1 - i) // 2)) FILTER (i % 2 = 1)::BIGINT AS y,
           1 << count(*) FILTER (i % 2 = 0) AS grid_columns,
           1 << count(*) FILTER (i % 2 = 1) AS grid_rows
    FROM (SELECT *, ((instr('0123456789bcdefghjkmnpqrstuvwxyz', cell[i // 5 + 1]) - 1) >> (4 - i % 5)) & 1 AS bit
          FROM (SELECT cell, unnest(range(5 * length(cell))) AS i
                FROM (SELECT cell FROM entries UNION SELECT unnest([geohash, left(geohash, 4)]) FROM readings)
                WHERE regexp_full_match(cell, '[0-9b-hjkmnp-z]{3,5}')))
    GROUP BY cell
),

-- The distance from every reporting site or hotel to every hotel within 2 degrees of latitude.
distances AS NOT MATERIALIZED (
    SELECT lat, lng, hotel_id,
           2 * 6371 * asin(sqrt(least(1, sin(radians(latitude - lat) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lng) / 2) ^ 2))) AS distance_km
    FROM (SELECT lat, lng FROM readings UNION SELECT latitude, longitude FROM located_hotels)
    JOIN located_hotels ON latitude BETWEEN lat - 2 AND lat + 2
)
