WITH ${feed_records}
SELECT parsing_date AS feed_date, sum(copies)::BIGINT AS delivered, count(*) AS records,
    count(*) FILTER (fault = 'missing') AS missing,
    count(*) FILTER (fault = 'malformed') AS malformed,
    count(*) FILTER (fault LIKE '%range') AS out_of_range,
    count(*) FILTER (fault IS NULL) AS valid,
    count(*) FILTER (received_at::DATE > parsing_date) AS late
FROM parsed
GROUP BY parsing_date
