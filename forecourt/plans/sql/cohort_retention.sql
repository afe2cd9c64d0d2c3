WITH ${observations},
starts AS (
    SELECT url, min(parsing_date) - min(min(parsing_date)) OVER () >= 7 AS known_start
    FROM observations
    GROUP BY url
),
debuts AS (
    SELECT url, min(week_start) AS first_week, arg_min(price_rub, week_start) AS first_price,
        min(week_start) FILTER (known_start) AS cohort_week
    FROM weekly JOIN starts USING (url)
    GROUP BY url
),
sized AS (SELECT *, count(*) OVER (PARTITION BY cohort_week) AS size FROM debuts)
SELECT cohort_week, ((week_start - first_week) // 7)::INTEGER AS weeks_later,
    count(*) AS listings_count,
    sum(price_rub)::DOUBLE / nullif(sum(first_price), 0) AS price_ratio,
    ((20000 * count(*) + size) // (2 * size) * 0.01)::DECIMAL(5, 2) AS retained_share
FROM weekly JOIN sized USING (url)
GROUP BY cohort_week, weeks_later, size
