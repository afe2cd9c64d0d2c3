WITH ${feed_records}
SELECT date_trunc('hour', received_at) AS arrival_hour, count(*) AS records,
    count(*) FILTER (record_id NOT IN (SELECT record_id FROM usable)) AS unusable,
    count(*) FILTER (received_at::DATE > parsing_date) AS late,
    max(received_at::DATE - parsing_date)::INTEGER AS max_days_late
FROM parsed
GROUP BY arrival_hour
