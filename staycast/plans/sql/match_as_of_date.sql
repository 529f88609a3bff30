WITH directory_by_day AS (
    SELECT weather_date, hotel_id, geohash AS hotel_geohash
    FROM (SELECT DISTINCT weather_date FROM readings)
    JOIN history ON changed_at IS NULL OR (changed_at AT TIME ZONE 'UTC')::DATE <= weather_date
    QUALIFY row_number() OVER (PARTITION BY weather_date, hotel_id
                               ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
        AND NOT deleted AND length(geohash) >= 4
)
SELECT reading_id, hotel_id, weather_date, hotel_geohash,
       CASE WHEN geohash = hotel_geohash THEN 5 WHEN left(geohash, 4) = left(hotel_geohash, 4) THEN 4 ELSE 3 END
           AS "precision"
FROM readings JOIN directory_by_day USING (weather_date)
WHERE left(geohash, 3) = left(hotel_geohash, 3)
QUALIFY "precision" = max("precision") OVER (PARTITION BY reading_id)
