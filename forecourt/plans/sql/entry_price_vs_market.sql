WITH ${observations},
firsts AS (SELECT DISTINCT ON (url) * FROM observations ORDER BY parsing_date),
market AS (
    SELECT brand, model, year, parsing_date AS market_date, count(*) AS market_count,
        ${median_price} AS market_median
    FROM observations
    GROUP BY brand, model, year, parsing_date
)
SELECT DISTINCT ON (url) url, parsing_date AS first_seen, price_rub AS first_price, market_date,
    market_count, market_median, (price_rub - market_median)::DECIMAL(12, 2) AS price_gap
FROM firsts
LEFT JOIN market ON market.brand = firsts.brand AND market.model = firsts.model
    AND market.year = firsts.year AND market_date < parsing_date
ORDER BY market_date DESC
