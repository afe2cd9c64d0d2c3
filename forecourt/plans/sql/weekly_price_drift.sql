WITH ${observations},
pooled AS (
    SELECT brand, week_start, price_rub, true AS is_now FROM weekly
    UNION ALL
    SELECT brand, week_start + 7, price_rub, false FROM weekly
),
shares AS (
    SELECT brand, week_start,
        count(*) FILTER (is_now) OVER week AS listings_count,
        count(*) FILTER (NOT is_now) OVER week AS previous_count,
        count(*) FILTER (is_now) OVER (week ORDER BY price_rub) / listings_count AS now,
        count(*) FILTER (NOT is_now) OVER (week ORDER BY price_rub) / previous_count AS earlier
    FROM pooled
    WHERE brand IS NOT NULL
    WINDOW week AS (PARTITION BY brand, week_start)
)
SELECT brand, week_start, listings_count, previous_count, max(abs(now - earlier)) AS drift
FROM shares
WHERE listings_count > 0 AND previous_count > 0
GROUP BY ALL
