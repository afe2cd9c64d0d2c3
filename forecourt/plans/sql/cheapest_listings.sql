SELECT id, title, price_rub, mileage_km, city,
    rank() OVER (ORDER BY price_rub) AS price_rank,
    percent_rank() OVER (ORDER BY price_rub) AS price_percentile,
    price_rub - avg(price_rub) OVER () AS deviation_from_avg
FROM ods_listings
ORDER BY price_rub, id
LIMIT 10
