WITH ${observations},
graded AS (
    SELECT *, if(DATE '2024-06-01' - parsing_date > 30, 'month', 'day') AS grain FROM observations
)
SELECT url, grain, date_trunc(grain, parsing_date)::DATE AS period_start, count(*) AS days_seen,
    min(parsing_date) AS first_seen, max(parsing_date) AS last_seen,
    arg_min(price_rub, parsing_date) AS first_price, arg_max(price_rub, parsing_date) AS last_price,
    min(price_rub) AS min_price, max(price_rub) AS max_price, ${avg_price} AS avg_price
FROM graded
GROUP BY url, grain, period_start
