SELECT hotel_id, left(straight.fine_geohash, 5) AS computed_geohash,
       list_max([n FOR n IN range(6) IF left(geohash, n) = left(straight.fine_geohash, n)])::INTEGER AS shared_length,
       CASE WHEN geohash IS NULL OR length(geohash) < 4 THEN 'unusable'
            WHEN geohash = computed_geohash THEN 'ok'
            WHEN translate(trim(geohash, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                 = computed_geohash THEN 'spelling'
            WHEN starts_with(geohash, computed_geohash) OR starts_with(computed_geohash, geohash) THEN 'length'
            WHEN geohash = left(exchanged.fine_geohash, 5) THEN 'swapped'
            WHEN computed_geohash IS NULL THEN 'unverifiable'
            ELSE 'elsewhere' END AS status
FROM hotels
LEFT JOIN geohashes AS straight ON straight.lat = latitude AND straight.lng = longitude
LEFT JOIN geohashes AS exchanged ON exchanged.lat = longitude AND exchanged.lng = latitude
