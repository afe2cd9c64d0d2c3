WITH raw AS (FROM staging_listings),
${parsed},
valid AS (FROM parsed WHERE fault IS NULL),
verdict AS (
    SELECT count(*) AS staged_rows,
        count(*) FILTER (fault IS NULL) AS valid_rows,
        count(*) FILTER (fault = 'malformed') AS malformed_rows,
        count(*) FILTER (fault IS NULL AND is_overlong) AS overlong_rows,
        (SELECT count(url) FROM (SELECT url FROM valid GROUP BY url HAVING count(*) > 1))
            AS duplicate_urls
    FROM parsed
),
outcome AS (
    SELECT *, malformed_rows + overlong_rows + duplicate_urls = 0 AS published FROM verdict
),
stored AS (
    SELECT price_rub FROM valid WHERE (SELECT published FROM outcome)
    UNION ALL
    SELECT price_rub FROM ods_listings WHERE NOT (SELECT published FROM outcome)
)
SELECT *, (SELECT count(*) FROM stored) AS ods_rows,
    (SELECT coalesce(sum(price_rub), 0) FROM stored)::DECIMAL(24, 2) AS ods_price_total
FROM outcome
