WITH RECURSIVE links AS (
    SELECT car.id, other.id AS other_id
    FROM ods_listings car JOIN ods_listings other USING (brand, model, year, city)
    WHERE car.id <> other.id AND brand <> '' AND model <> '' AND city <> ''
        AND abs(car.mileage_km - other.mileage_km) <= 100
        AND greatest(car.price_rub, other.price_rub) <= 1.05 * least(car.price_rub, other.price_rub)
),
reach AS (
    SELECT id, id AS source FROM links GROUP BY id HAVING id < min(other_id)
    UNION
    SELECT other_id, source FROM reach JOIN links USING (id)
)
SELECT id, min(source) AS cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM reach
GROUP BY id
