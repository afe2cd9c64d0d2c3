WITH clean AS (FROM ods_listings),
mart AS (${mart})
SELECT brand, model, format('{:,}', round_even(avg_price, 0)::BIGINT) AS avg_price,
    format('{:,}', round_even(median_price, 0)::BIGINT) AS median_price, listings_count
FROM mart
WHERE id = 1
