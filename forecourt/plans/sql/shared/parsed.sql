-- Types the text numbers of `raw`, and names each row's first fault.
numbers AS (
    SELECT *,
        trim(replace(price_raw, ' ', ''), chr(9) || chr(10) || chr(11) || chr(12) || chr(13))
            AS price_text,
        regexp_full_match(price_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AS is_number,
        CASE WHEN is_number THEN try_cast(price_text AS DECIMAL(38, 18)) END AS exact_price,
        CASE WHEN regexp_full_match(year_raw, '[\s\v]*[+-]?[0-9]+[\s\v]*')
            THEN try_cast(year_raw AS INTEGER) END AS year,
        CASE WHEN regexp_full_match(mileage_raw, '[\s\v]*[+-]?[0-9]+[\s\v]*')
            THEN try_cast(mileage_raw AS INTEGER) END AS mileage_km
    FROM raw
),
parsed AS (
    SELECT *,
        CASE WHEN title IS NOT NULL THEN split_part(title, ' ', 1) END AS brand,
        CASE WHEN title IS NOT NULL THEN split_part(title, ' ', 2) END AS model,
        try_cast(round(exact_price, 2) AS DECIMAL(12, 2)) AS price_rub,
        CASE
            WHEN '' IN (coalesce(price_raw, ''), coalesce(year_raw, ''), coalesce(mileage_raw, ''))
                THEN 'missing'
            WHEN year IS NULL OR mileage_km IS NULL
                OR NOT (is_number OR regexp_full_match(lower(price_text), '[+-]?(nan|infinity)'))
                THEN 'malformed'
            WHEN (exact_price > 0 AND exact_price < 10000000) IS NOT TRUE THEN 'price_range'
            WHEN year NOT BETWEEN 1990 AND 2024 THEN 'year_range'
            WHEN mileage_km NOT BETWEEN 0 AND 999999 THEN 'mileage_range'
        END AS fault,
        (length(rtrim(brand, ' ')) > 50 OR length(rtrim(model, ' ')) > 50
            OR length(rtrim(city, ' ')) > 100 OR length(rtrim(seller_type, ' ')) > 50) IS TRUE
            AS is_overlong
    FROM numbers
)
