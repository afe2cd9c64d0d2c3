WITH RECURSIVE matched AS (
    SELECT entry.*, year, price_rub, mileage_km, city
    FROM (${title_matches}) entry JOIN ods_listings USING (id)
),
links AS (
    SELECT car.id, other.id AS other_id
    FROM matched car JOIN matched other USING (model_id, year, city)
    WHERE car.id <> other.id AND city <> '' AND abs(car.mileage_km - other.mileage_km) <= 100
        AND greatest(car.price_rub, other.price_rub) <= 1.05 * least(car.price_rub, other.price_rub)
),
reach AS (
    SELECT id, id AS source FROM links GROUP BY id HAVING id < min(other_id)
    UNION
    SELECT other_id, source FROM reach JOIN links USING (id)
),
duplicates AS (
    SELECT id, 'duplicate' AS reason
    FROM (SELECT id, min(source) AS cluster_id FROM reach GROUP BY id) JOIN matched USING (id)
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY price_rub, id) > 1
),
cars AS (
    SELECT id, (price_rub * 100)::HUGEINT AS cents, count(*) OVER segment AS n,
        sum(cents) OVER segment AS total, sum(cents * cents) OVER segment AS squares
    FROM matched ANTI JOIN duplicates USING (id)
    WHERE model_id IS NOT NULL
    WINDOW segment AS (PARTITION BY model_id, year)
),
judged AS (
    FROM matched LEFT JOIN (
        FROM duplicates
        UNION ALL
        SELECT id, if((n * cents - total) * (n * cents - total) * (n - 1)
            > 4 * n * (n * squares - total * total), 'outlier', 'kept')
        FROM cars
    ) USING (id)
),
counts AS (
    SELECT model_id, brand, model, count(*) AS listings_count,
        count(*) FILTER (reason = 'duplicate') AS duplicate_count,
        count(*) FILTER (reason = 'outlier') AS outlier_count,
        count(*) FILTER (reason = 'kept') AS kept_count
    FROM judged
    GROUP BY ALL
),
figures AS (SELECT model_id, ${mart_figures} FROM judged WHERE reason = 'kept' GROUP BY model_id)
FROM counts LEFT JOIN (SELECT * EXCLUDE (listings_count) FROM figures) USING (model_id)
