SELECT id, brand, model, year, price_rub, mileage_km
FROM ods_listings car
WHERE brand IS NOT NULL AND model IS NOT NULL AND NOT EXISTS (
    FROM ods_listings rival
    WHERE rival.brand = car.brand AND rival.model = car.model AND rival.year >= car.year
        AND rival.price_rub <= car.price_rub AND rival.mileage_km <= car.mileage_km
        AND (rival.year > car.year OR rival.price_rub < car.price_rub
            OR rival.mileage_km < car.mileage_km)
)
