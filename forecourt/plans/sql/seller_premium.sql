WITH contested AS (
    SELECT *, avg(price_rub) OVER segment AS expected
    FROM ods_listings
    WHERE brand <> '' AND model <> '' AND seller_type <> ''
    WINDOW segment AS (PARTITION BY brand, model, year)
    QUALIFY count(DISTINCT seller_type) OVER segment > 1
)
SELECT seller_type, count(*) AS listings_count,
    count(DISTINCT (brand, model, year)) AS segments_count, avg(price_rub) AS avg_price,
    avg(expected) AS avg_expected_price, avg_price / nullif(avg_expected_price, 0) AS price_ratio
FROM contested
GROUP BY seller_type
