WITH ${observations},
lives AS (
    SELECT brand, model, min(parsing_date) OVER (PARTITION BY url) AS first_seen,
        parsing_date AS last_seen, max(parsing_date) OVER () - 7 AS day
    FROM observations
    QUALIFY parsing_date = max(parsing_date) OVER (PARTITION BY url)
)
SELECT brand, model, count(*) FILTER (last_seen > day) AS on_sale_count,
    count(*) FILTER (last_seen <= day) AS sold_count,
    avg(last_seen - first_seen + 1) FILTER (last_seen <= day) AS avg_days_to_sell,
    on_sale_count * 28 / nullif(sold_count, 0) AS days_of_supply
FROM lives
WHERE first_seen <= day AND last_seen > day - 28
GROUP BY brand, model
