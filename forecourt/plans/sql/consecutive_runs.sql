WITH delivered AS (
    WITH ${file_records},
    ${run_report}
),
collected AS (
    WITH ${offer_records},
    ${run_report}
)
SELECT 1 AS run_number, *, 0::BIGINT AS feed_rows FROM delivered
UNION ALL
SELECT unnest([2, 3]), *, staging_rows FROM collected
