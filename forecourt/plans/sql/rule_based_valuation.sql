WITH entries AS (
    SELECT DISTINCT ON (name) lower(brand || ' ' || model) AS name, base_price AS new_price
    FROM car_catalog
    ORDER BY model_id
)
SELECT id, coalesce(new_price, 2500000) AS base_price,
    greatest(800000, base_price - 150000 * (2024 - year) - mileage_km) AS expected_price,
    (price_rub - expected_price)::DECIMAL(22, 2) AS price_gap,
    greatest(5000, 15000 * (2024 - year)) AS expected_mileage_km,
    mileage_km - expected_mileage_km AS mileage_gap_km
FROM ods_listings LEFT JOIN entries ON name = lower(split_part(title, ',', 1))
