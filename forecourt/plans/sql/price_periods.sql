WITH ${observations},
starts AS (
    SELECT url, parsing_date AS valid_from, price_rub,
        price_rub - lag(price_rub) OVER (PARTITION BY url ORDER BY parsing_date) AS price_change
    FROM observations
    QUALIFY price_change IS DISTINCT FROM 0
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY url ORDER BY valid_from) AS valid_to FROM starts
)
SELECT url, valid_from, valid_to, max(parsing_date) AS last_seen, price_rub,
    price_change::DECIMAL(12, 2) AS price_change, count(*) AS observations
FROM periods JOIN observations USING (url, price_rub)
WHERE parsing_date >= valid_from AND (valid_to IS NULL OR parsing_date < valid_to)
GROUP BY ALL
