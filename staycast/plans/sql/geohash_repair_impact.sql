WITH sets AS (
    SELECT edition, reading_id, "precision", list(hotel_id ORDER BY hotel_id) AS ids FROM all_matches GROUP BY ALL
)
SELECT coalesce(earlier."precision", 0) AS precision_before, coalesce(later."precision", 0) AS precision_after,
       count(*) AS readings, count(*) FILTER (earlier.ids IS DISTINCT FROM later.ids) AS changed_readings,
       coalesce(sum(len(earlier.ids)), 0)::BIGINT AS forecasts_before,
       coalesce(sum(len(later.ids)), 0)::BIGINT AS forecasts_after
FROM readings
LEFT JOIN (FROM sets WHERE edition = 'stored') AS earlier USING (reading_id)
LEFT JOIN (FROM sets WHERE edition = 'repaired') AS later USING (reading_id)
GROUP BY ALL
