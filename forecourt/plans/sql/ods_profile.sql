SELECT count(*) AS total_cleaned, count(DISTINCT city) AS unique_cities,
    count(DISTINCT seller_type) AS unique_seller_types, avg(price_rub) AS avg_price,
    stddev_samp(price_rub) AS stddev_price
FROM ods_listings
