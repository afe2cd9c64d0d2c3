WITH ${file_records},
traced AS (
    SELECT file_id, id = min(id) OVER copies AS is_new, min(file_id) OVER copies AS source_id
    FROM raw
    WINDOW copies AS (PARTITION BY raw_json)
)
SELECT file_id, count(*) AS record_count, count(*) FILTER (is_new) AS new_count,
    min(source_id) FILTER (source_id < file_id) AS first_source_id
FROM traced
GROUP BY file_id
