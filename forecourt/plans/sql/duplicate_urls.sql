WITH raw AS (FROM staging_listings),
${parsed}
SELECT url, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id,
    count(DISTINCT price_rub) AS distinct_prices
FROM parsed
WHERE fault IS NULL AND url IS NOT NULL
GROUP BY url
HAVING count(*) > 1
