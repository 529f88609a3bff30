SELECT source, field, kind AS json_type, count(*) AS records, count(*) / any_value(total) AS share,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM fields JOIN (SELECT *, count(*) OVER (PARTITION BY source) AS total FROM objects) USING (source, record_id)
GROUP BY source, field, kind
