WITH ${observations},
cities AS (
    SELECT week_start, city, count(*) AS listings_count, ${avg_price} AS avg_price,
        sum(count(*)) OVER (PARTITION BY week_start) AS total
    FROM weekly
    GROUP BY week_start, city
),
ranked AS (
    SELECT * EXCLUDE (total),
        ((20000 * listings_count + total) // (2 * total) * 0.01)::DECIMAL(5, 2) AS market_share,
        rank() OVER (PARTITION BY week_start ORDER BY avg_price DESC) AS price_rank
    FROM cities
)
SELECT ranked.*, earlier.price_rank AS previous_rank
FROM ranked
LEFT JOIN ranked earlier ON earlier.city IS NOT DISTINCT FROM ranked.city
    AND earlier.week_start = ranked.week_start - 7
