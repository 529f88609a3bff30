WITH silences AS (
    SELECT key, sent_at, epoch_us(sent_at) - epoch_us(lag(sent_at) OVER (PARTITION BY key ORDER BY sent_at)) AS micros
    FROM weather_records WHERE key <> ''
)
SELECT key, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS records
FROM (SELECT *, count(*) FILTER (micros > 36 * 3600000000) OVER (PARTITION BY key ORDER BY sent_at) AS outages
      FROM silences)
GROUP BY key, outages
