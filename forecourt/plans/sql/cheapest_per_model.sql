SELECT id, brand, model, price_rub, mileage_km, city,
    rank() OVER by_price AS price_rank,
    percent_rank() OVER by_price AS price_percentile,
    price_rub - avg(price_rub) OVER (PARTITION BY brand, model) AS deviation_from_avg
FROM ods_listings
WINDOW by_price AS (PARTITION BY brand, model ORDER BY price_rub)
QUALIFY row_number() OVER (PARTITION BY brand, model ORDER BY price_rub, id) <= 10
