WITH raw AS (FROM staging_listings),
${parsed}
SELECT count(*) AS row_count, count(exact_price) AS price_count,
    min(exact_price)::DOUBLE AS min_price, max(exact_price)::DOUBLE AS max_price,
    avg(exact_price::DECIMAL(38, 8)) AS avg_price,
    format('{:,}', round_even(min_price, 0)::BIGINT) AS min_text,
    format('{:,}', round_even(max_price, 0)::BIGINT) AS max_text,
    format('{:,}', round_even(avg_price, 0)::BIGINT) AS avg_text
FROM parsed
