WITH segments AS (
    SELECT brand, model, year, count(*) AS segment_count, ${avg_price} AS segment_avg_price,
        avg(price_rub) AS mean, nullif(stddev_samp(price_rub), 0) AS deviation
    FROM ods_listings
    GROUP BY brand, model, year
)
SELECT id, car.brand, car.model, car.year, price_rub, segment_count, segment_avg_price,
    (price_rub - mean) / deviation AS z_score
FROM ods_listings car
JOIN segments ON car.brand IS NOT DISTINCT FROM segments.brand
    AND car.model IS NOT DISTINCT FROM segments.model AND car.year = segments.year
WHERE round(abs(z_score), 11) > 2
