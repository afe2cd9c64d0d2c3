WITH cities AS (
    SELECT city, count(*) AS listings_count, ${avg_price} AS avg_price,
        ${avg_mileage} AS avg_mileage, sum(count(*)) OVER () AS total
    FROM ods_listings
    GROUP BY city
)
SELECT * EXCLUDE (total),
    ((20000 * listings_count + total) // (2 * total) * 0.01)::DECIMAL(5, 2) AS market_share,
    rank() OVER (ORDER BY avg_price DESC) AS price_rank
FROM cities
ORDER BY listings_count DESC, city NULLS LAST
