-- The feed's distinct records, `parsed`, and the `usable` ones among them.
raw AS (
    SELECT record_id, received_at, listing_id, url, title, city, seller_type,
        price AS price_raw, year AS year_raw, mileage AS mileage_raw,
        CASE WHEN regexp_full_match(parsing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(parsing_date AS DATE) END AS parsing_date,
        count(*) AS copies
    FROM listing_feed
    GROUP BY ALL
),
${parsed},
usable AS (
    SELECT url, parsing_date, record_id, title, brand, model, year, price_rub, mileage_km, city,
        seller_type, received_at
    FROM parsed
    WHERE fault IS NULL AND url <> '' AND parsing_date IS NOT NULL
)
