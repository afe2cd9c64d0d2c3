WITH ${observations},
days AS (
    SELECT parsing_date, lag(parsing_date) OVER (ORDER BY parsing_date) AS day_before,
        lead(parsing_date) OVER (ORDER BY parsing_date) AS day_after
    FROM observations
    GROUP BY parsing_date
),
sightings AS (
    SELECT *, lag(parsing_date) OVER life AS seen_before,
        lead(parsing_date) OVER life AS seen_after,
        lag(price_rub) OVER life AS price_before
    FROM observations JOIN days USING (parsing_date)
    WINDOW life AS (PARTITION BY url ORDER BY parsing_date)
)
SELECT parsing_date AS feed_date, count(*) AS active_count,
    count(*) FILTER (seen_before IS NULL) AS new_count,
    count(*) FILTER (seen_before < day_before) AS returned_count,
    lag(count(*) FILTER (seen_after IS DISTINCT FROM day_after), 1, 0) OVER (ORDER BY parsing_date)
        AS gone_count,
    count(*) FILTER (price_rub < price_before) AS cut_count
FROM sightings
GROUP BY parsing_date
