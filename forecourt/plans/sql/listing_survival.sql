WITH ${observations},
lives AS (
    SELECT first(seller_type ORDER BY parsing_date) AS seller_type,
        (max(parsing_date) - min(parsing_date) + 1)::INTEGER AS duration_days,
        max(parsing_date) + 7 <= (SELECT max(parsing_date) FROM observations) AS is_over
    FROM observations
    GROUP BY url
),
steps AS (
    SELECT seller_type, duration_days,
        sum(count(*)) OVER (PARTITION BY seller_type ORDER BY duration_days DESC)::BIGINT
            AS at_risk,
        count(*) FILTER (is_over) AS ended, count(*) FILTER (NOT is_over) AS censored
    FROM lives
    GROUP BY seller_type, duration_days
)
SELECT *,
    product(1 - ended / at_risk) OVER (PARTITION BY seller_type ORDER BY duration_days) AS survival
FROM steps
