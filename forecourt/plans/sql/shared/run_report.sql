-- What a whole run on the staged rows of `raw` must report.
${cleaned},
mart AS (${mart}),
counts AS (
    SELECT (SELECT count(*) FROM raw) AS staging_rows,
        (SELECT count(reason) FROM judged) AS quarantine_rows, count(*) AS ods_rows,
        (SELECT count(*) FROM mart) AS mart_rows, count(DISTINCT city) AS unique_cities,
        count(DISTINCT seller_type) AS unique_seller_types
    FROM clean
)
SELECT counts.*, brand AS sample_brand, model AS sample_model,
    format('{:,}', round_even(avg_price, 0)::BIGINT) AS sample_avg_price,
    format('{:,}', round_even(median_price, 0)::BIGINT) AS sample_median_price,
    listings_count AS sample_listings_count,
    staging_rows + quarantine_rows + ods_rows + mart_rows AS stored_rows
FROM counts LEFT JOIN mart ON mart.id = 1
