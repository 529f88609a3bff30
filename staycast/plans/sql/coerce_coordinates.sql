WITH judged AS (
    SELECT record_id, field, IF(abs(number) <= IF(field = 'lat', 90, 180), number, NULL) AS degrees,
           CASE WHEN number IS NULL THEN 'not_numeric' WHEN degrees IS NULL THEN 'out_of_range'
                WHEN kind = 'string' THEN 'quoted' ELSE 'number' END AS status
    FROM fields WHERE source = 'weather' AND kind <> 'null'
)
SELECT record_id, max(degrees) FILTER (field = 'lat') AS lat, max(degrees) FILTER (field = 'lng') AS lng,
       coalesce(max(status) FILTER (field = 'lat'), 'missing') AS lat_status,
       coalesce(max(status) FILTER (field = 'lng'), 'missing') AS lng_status
FROM objects LEFT JOIN judged USING (record_id)
WHERE source = 'weather'
GROUP BY record_id
