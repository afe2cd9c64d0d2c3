WITH ${observations},
followed AS (
    SELECT seller_type, price_rub, lag(price_rub) OVER life AS previous,
        CASE WHEN min(parsing_date) OVER life - min(parsing_date) OVER () >= 7
            THEN ((parsing_date - min(parsing_date) OVER life) // 7 + 1)::INTEGER
        END AS week_on_market
    FROM observations
    WINDOW life AS (PARTITION BY url ORDER BY parsing_date)
)
SELECT seller_type, week_on_market, count(*) AS observations,
    count(*) FILTER (price_rub < previous) AS cut_count,
    ((20000 * cut_count + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS cut_share,
    100 * sum(previous - price_rub) FILTER (price_rub < previous)::DOUBLE
        / sum(previous) FILTER (price_rub < previous) AS cut_depth
FROM followed
WHERE previous IS NOT NULL
GROUP BY seller_type, week_on_market
