${avg_price} AS avg_price,
${median_price} AS median_price,
min(price_rub) AS min_price,
max(price_rub) AS max_price,
count(*) AS listings_count,
${avg_mileage} AS avg_mileage_km
