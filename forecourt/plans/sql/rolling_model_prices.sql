WITH ${observations},
days AS (SELECT DISTINCT brand, model, parsing_date AS feed_date FROM observations),
windows AS (
    SELECT days.*, count(*) AS observations, count(DISTINCT url) AS listings_count,
        ${avg_price} AS avg_price, ${median_price} AS median_price
    FROM days JOIN observations seen ON seen.brand IS NOT DISTINCT FROM days.brand
        AND seen.model IS NOT DISTINCT FROM days.model AND feed_date - parsing_date BETWEEN 0 AND 6
    GROUP BY days.brand, days.model, feed_date
)
SELECT windows.*, (windows.avg_price - earlier.avg_price)::DECIMAL(12, 2) AS week_change
FROM windows
LEFT JOIN windows earlier ON earlier.brand IS NOT DISTINCT FROM windows.brand
    AND earlier.model IS NOT DISTINCT FROM windows.model
    AND earlier.feed_date = windows.feed_date - 7
