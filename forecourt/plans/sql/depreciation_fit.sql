WITH cars AS (
    SELECT brand, model, 2024 - year AS age, mileage_km AS km, price_rub::DOUBLE AS price
    FROM ods_listings
),
fits AS (
    SELECT brand, model, count(*) AS listings_count,
        CASE WHEN count(*) >= 10 AND min(age) < max(age) AND min(km) < max(km)
            AND corr(age, km) ** 2 <= 0.999
            THEN var_pop(age) * var_pop(km) - covar_pop(age, km) ** 2 END AS determinant,
        (covar_pop(age, km) * covar_pop(km, price) - var_pop(km) * covar_pop(age, price))
            / determinant AS loss_per_year,
        (covar_pop(age, km) * covar_pop(age, price) - var_pop(age) * covar_pop(km, price))
            / determinant AS loss_per_km,
        avg(price) + loss_per_year * avg(age) + loss_per_km * avg(km) AS base_price
    FROM cars
    GROUP BY brand, model
)
SELECT fits.brand, fits.model, listings_count, base_price, loss_per_year, loss_per_km,
    sqrt(avg((price - base_price + loss_per_year * age + loss_per_km * km) ** 2)) AS rmse
FROM fits
JOIN cars ON cars.brand IS NOT DISTINCT FROM fits.brand
    AND cars.model IS NOT DISTINCT FROM fits.model
GROUP BY ALL
