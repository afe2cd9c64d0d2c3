WITH raw AS (FROM staging_listings),
${cleaned}
SELECT id, try_cast(raw_json AS JSON) ->> 'listing_id' AS listing_id, url, price_raw, year_raw,
    mileage_raw, reason
FROM judged
WHERE reason IS NOT NULL
