WITH scored AS (
    SELECT *, (price_rub - avg(price_rub) OVER ()) / nullif(stddev_samp(price_rub) OVER (), 0) AS z
    FROM ods_listings
)
SELECT id, title, price_rub, mileage_km, city, round(z, 2)::DECIMAL(10, 2) AS z_score
FROM scored
WHERE round(abs(z), 11) > 2
ORDER BY abs(z) DESC, id
