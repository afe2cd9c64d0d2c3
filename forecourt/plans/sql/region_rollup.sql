WITH places AS (
    SELECT DISTINCT ON (name) lower(trim(city, ' ')) AS name, city, region
    FROM city_regions
    ORDER BY city
),
levels AS (
    SELECT CASE grouping(region, places.city)
            WHEN 0 THEN 'city' WHEN 1 THEN 'region' ELSE 'total' END
            AS level,
        region, places.city, count(*) AS listings_count, ${avg_price} AS avg_price,
        ${median_price} AS median_price, (SELECT count(*) FROM ods_listings) AS total
    FROM ods_listings LEFT JOIN places ON name = lower(trim(ods_listings.city, ' '))
    GROUP BY ROLLUP (region, places.city)
    HAVING count(*) > 0
)
SELECT * EXCLUDE (total),
    ((20000 * listings_count + total) // (2 * total) * 0.01)::DECIMAL(5, 2) AS market_share
FROM levels
