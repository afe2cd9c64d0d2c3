WITH ${file_records},
${cleaned},
mart AS (${mart})
SELECT 'staging' AS layer, count(*) AS row_count, max(id) AS max_id FROM raw
UNION ALL
SELECT 'ods', count(*), max(id) FROM clean
UNION ALL
SELECT 'mart', count(*), max(id) FROM mart
