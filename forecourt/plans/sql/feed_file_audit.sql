WITH ${file_records},
${parsed}
SELECT file_id, count(id) AS record_count, count(id) FILTER (fault IS NULL) AS valid_count,
    CASE
        WHEN any_value(content = '') THEN 'empty'
        WHEN file_id NOT IN (SELECT file_id FROM headers) THEN 'missing_column'
        WHEN bool_or(record.parsing_date <> '' AND parsing_date IS NULL) THEN 'bad_date'
        WHEN bool_or(fault = 'malformed') THEN 'malformed'
        WHEN bool_or(fault IS NULL AND is_overlong) THEN 'overlong'
        WHEN count(DISTINCT url) FILTER (fault IS NULL) < valid_count THEN 'duplicate_url'
        ELSE 'ok'
    END AS verdict
FROM feed_files LEFT JOIN parsed USING (file_id)
GROUP BY file_id
