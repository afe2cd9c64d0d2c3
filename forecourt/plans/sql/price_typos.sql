WITH segments AS (
    SELECT brand, model, year, ${median_price} AS median_price
    FROM ods_listings
    GROUP BY brand, model, year
    HAVING count(*) >= 5 AND median_price >= 1000
),
typos (typo, factor) AS (
    VALUES ('none', 1), ('extra_digit', 0.1), ('missing_digit', 10), ('in_thousands', 1000)
),
judged AS (
    SELECT id, brand, model, year, price_rub, median_price, typo,
        round(price_rub * factor, 2)::DECIMAL(12, 2) AS suggested_price
    FROM ods_listings
    JOIN segments USING (brand, model, year)
    LEFT JOIN typos ON price_rub * factor BETWEEN median_price * 0.65 AND median_price * 1.35
),
tokens AS (
    SELECT price_rub
    FROM judged
    GROUP BY price_rub
    HAVING count(DISTINCT (brand, model, year)) FILTER (typo IS NULL) > 1
        AND count(*) FILTER (typo IS NULL) > count(*) FILTER (typo = 'none')
)
FROM judged ANTI JOIN tokens USING (price_rub) WHERE typo <> 'none'
