WITH checked AS (
    SELECT *, TRY_CAST(regexp_extract(wthr_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS stated,
           (year = year(stated) AND month = month(stated) AND day = day(stated)) IS TRUE AS agrees,
           (year = year(stated) AND day = month(stated) AND month = day(stated)) IS TRUE AS agrees_swapped,
           (isfinite(avg_tmpr_c) AND isfinite(avg_tmpr_f)) IS TRUE AS measured
    FROM weather_readings
)
SELECT * FROM (
    SELECT reading_id,
           unnest([IF(isfinite(lat + lng) AND abs(lat) <= 90 AND abs(lng) <= 180, NULL, 'bad_place'),
                   CASE WHEN stated IS NULL THEN 'bad_date' WHEN agrees THEN NULL
                        WHEN agrees_swapped THEN 'parts_swapped' ELSE 'parts_wrong' END,
                   CASE WHEN NOT measured THEN 'no_temperature'
                        WHEN abs((avg_tmpr_f - 32) / 1.8 - avg_tmpr_c) > 0.15 THEN 'units_differ' END]) AS issue
    FROM checked
) WHERE issue IS NOT NULL
