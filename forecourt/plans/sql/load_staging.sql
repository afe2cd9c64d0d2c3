WITH ${file_records}
SELECT * EXCLUDE (file_id, record) FROM raw
