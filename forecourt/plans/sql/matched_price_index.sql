WITH ${observations},
days AS (
    SELECT seen.brand, seen.parsing_date AS feed_date, count(earlier.url) AS matched_count,
        coalesce(geomean(seen.price_rub / earlier.price_rub), 1) AS daily_ratio
    FROM observations seen
    LEFT JOIN observations earlier ON earlier.url = seen.url
        AND earlier.parsing_date = seen.parsing_date - 1
        AND earlier.price_rub > 0 AND seen.price_rub > 0
    GROUP BY ALL
)
SELECT *, 100 * product(daily_ratio) OVER (PARTITION BY brand ORDER BY feed_date) AS price_index
FROM days
