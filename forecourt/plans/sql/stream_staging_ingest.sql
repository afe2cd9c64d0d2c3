SELECT DISTINCT record_id,
    CASE WHEN regexp_full_match(parsing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_cast(parsing_date AS DATE) END AS parsing_date,
    url, title, price AS price_raw, year AS year_raw, mileage AS mileage_raw, city, seller_type,
    to_json(struct_pack(listing_id, url, title, year, price, mileage, city, seller_type,
        listing_feed.parsing_date))::VARCHAR AS raw_json,
    received_at
FROM listing_feed
