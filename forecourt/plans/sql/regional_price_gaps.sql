WITH markets AS (
    SELECT brand, model, year, region, ${median_price} AS median_price
    FROM ods_listings JOIN city_regions USING (city)
    WHERE brand IS NOT NULL AND model IS NOT NULL
    GROUP BY brand, model, year, region
    HAVING count(*) >= 3
)
SELECT brand, model, year, count(*) AS regions_count,
    first(region ORDER BY median_price, region) AS cheapest_region,
    min(median_price) AS cheapest_median,
    last(region ORDER BY median_price, region) AS dearest_region,
    max(median_price) AS dearest_median,
    (dearest_median - cheapest_median)::DECIMAL(12, 2) AS price_gap
FROM markets
GROUP BY brand, model, year
HAVING count(*) > 1
