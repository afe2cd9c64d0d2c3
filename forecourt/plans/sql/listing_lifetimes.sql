WITH ${observations},
changes AS (
    SELECT *, price_rub - lag(price_rub) OVER (PARTITION BY url ORDER BY parsing_date) AS change
    FROM observations
)
SELECT url, min(parsing_date) AS first_seen, max(parsing_date) AS last_seen,
    (last_seen - first_seen + 1)::INTEGER AS days_on_market, count(*) AS days_seen,
    arg_min(price_rub, parsing_date) AS first_price, arg_max(price_rub, parsing_date) AS last_price,
    count(*) FILTER (change < 0) AS price_cuts, count(*) FILTER (change > 0) AS price_rises,
    last_seen = (SELECT max(parsing_date) FROM observations) AS active
FROM changes
GROUP BY url
