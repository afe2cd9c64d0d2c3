WITH guide AS (
    SELECT brand, model, year, count(*) AS listings_count,
        quantile_cont(price_rub::DOUBLE, 0.1) AS p10, quantile_cont(price_rub::DOUBLE, 0.25) AS p25,
        quantile_cont(price_rub::DOUBLE, 0.5) AS p50, quantile_cont(price_rub::DOUBLE, 0.75) AS p75,
        quantile_cont(price_rub::DOUBLE, 0.9) AS p90
    FROM ods_listings
    GROUP BY brand, model, year
)
SELECT guide.*, guide.p50 / nullif(newer.p50, 0) AS value_kept
FROM guide
LEFT JOIN guide newer ON newer.brand IS NOT DISTINCT FROM guide.brand
    AND newer.model IS NOT DISTINCT FROM guide.model AND newer.year = guide.year + 1
