SELECT seller_type, count(*) AS listings_count, ${avg_price} AS avg_price,
    ${median_price} AS median_price, min(price_rub) AS min_price, max(price_rub) AS max_price,
    ${avg_mileage} AS avg_mileage
FROM ods_listings
GROUP BY seller_type
ORDER BY avg_price DESC, seller_type NULLS LAST
