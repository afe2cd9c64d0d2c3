WITH ${feed_records}
SELECT DISTINCT ON (url) url, record_id, parsing_date,
    min(parsing_date) OVER (PARTITION BY url) AS first_seen, title, brand, model, year, price_rub,
    mileage_km, city, seller_type
FROM usable
ORDER BY parsing_date DESC, received_at DESC, record_id DESC
