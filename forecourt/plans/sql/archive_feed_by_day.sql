WITH ${feed_records}
SELECT parsing_date AS feed_date, count(*) AS record_count, min(received_at) AS first_received,
    max(received_at) AS last_received
FROM raw
GROUP BY parsing_date
