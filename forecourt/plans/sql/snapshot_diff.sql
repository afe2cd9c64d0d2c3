WITH raw AS (FROM staging_listings),
${cleaned},
earlier AS (SELECT DISTINCT ON (url) * FROM ods_listings WHERE url IS NOT NULL ORDER BY id),
later AS (FROM clean WHERE url IS NOT NULL)
SELECT url,
    CASE
        WHEN earlier.id IS NULL THEN 'new'
        WHEN later.id IS NULL THEN 'removed'
        WHEN earlier.price_rub <> later.price_rub THEN 'repriced'
        WHEN earlier.title IS DISTINCT FROM later.title OR earlier.year <> later.year
            OR earlier.mileage_km <> later.mileage_km OR earlier.city IS DISTINCT FROM later.city
            OR earlier.seller_type IS DISTINCT FROM later.seller_type THEN 'edited'
    END AS change_type,
    earlier.price_rub AS old_price, later.price_rub AS new_price,
    (new_price - old_price)::DECIMAL(12, 2) AS price_change
FROM earlier FULL JOIN later USING (url)
WHERE change_type IS NOT NULL
