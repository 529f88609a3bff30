-- DuckDB counts edits in bytes, so each pair's characters are first replaced by one-byte codes.
WITH RECURSIVE named AS (
    SELECT hotel_id, latitude, longitude,
           string_split(translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
               AS letters
    FROM located_hotels WHERE trim(name, ' ') <> ''
),
close_pairs AS MATERIALIZED (
    SELECT own.hotel_id, other.hotel_id AS other_id, own.letters, other.letters AS other_letters,
           list_distinct(own.letters || other.letters) AS alphabet
    FROM named AS own
    JOIN distances ON lat = own.latitude AND lng = own.longitude AND distance_km <= 0.2
    JOIN named AS other ON other.hotel_id = distances.hotel_id
),
links AS MATERIALIZED (
    SELECT hotel_id, other_id FROM close_pairs
    WHERE levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN letters], ''),
                      array_to_string([chr(list_position(alphabet, c)) FOR c IN other_letters], '')) <= 2
),
reachable AS (
    SELECT hotel_id AS other_id, hotel_id AS origin FROM hotels
    UNION SELECT hotel_id, origin FROM reachable JOIN links USING (other_id)
)
SELECT other_id AS hotel_id, min(origin) AS group_id, count(*) AS group_size FROM reachable GROUP BY other_id
