WITH pairs AS (
    SELECT car.id, other.id AS other_id, other.price_rub,
        row_number() OVER (
            PARTITION BY car.id ORDER BY abs(other.mileage_km - car.mileage_km), other.id) AS place
    FROM ods_listings car JOIN ods_listings other USING (brand, model, year)
    WHERE car.id <> other.id
),
valued AS (
    SELECT id, count(*) AS found, arg_min(other_id, place) AS nearest_id,
        ${median_price} AS comparable_price
    FROM pairs
    WHERE place <= 5
    GROUP BY id
)
SELECT id, price_rub, coalesce(found, 0)::INTEGER AS comparables_count, nearest_id,
    comparable_price, (price_rub - comparable_price)::DECIMAL(12, 2) AS price_gap
FROM ods_listings LEFT JOIN valued USING (id)
