-- The collected offers as feed records.
feed AS (
    SELECT listing_id, 'https://listings.example/' || listing_id AS url,
        brand || ' ' || model || ', ' || year AS title, year, price, mileage, city, seller_type,
        '2024-06-01' AS parsing_date
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM source_offers)
)
