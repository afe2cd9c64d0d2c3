WITH first_pass AS (
    WITH raw AS (FROM staging_listings),
    ${cleaned}
    SELECT id, url, reason FROM judged
),
spaceless AS (
    SELECT * REPLACE (
        regexp_replace(price_raw, '[ \xA0]', '', 'g') AS price_raw,
        regexp_replace(year_raw, '[ \xA0]', '', 'g') AS year_raw,
        regexp_replace(mileage_raw, '[ \xA0]', '', 'g') AS mileage_raw)
    FROM staging_listings
    WHERE id IN (SELECT id FROM first_pass WHERE reason = 'malformed')
),
second_pass AS (
    WITH raw AS (
        SELECT * REPLACE (
            regexp_replace(regexp_replace(price_raw, '₽$', ''), ',([0-9]{1,2})$', '.\1')
                AS price_raw,
            regexp_replace(year_raw, '(\.0)?(г\.)?$', '') AS year_raw,
            regexp_replace(mileage_raw, '(\.0)?(км)?$', '') AS mileage_raw)
        FROM spaceless
    ),
    ${cleaned}
    SELECT id, year, price_rub, mileage_km,
        CASE
            WHEN reason IS NOT NULL THEN reason
            WHEN url IN (SELECT url FROM first_pass WHERE reason IS NULL) THEN 'duplicate_url'
            ELSE 'recovered'
        END AS outcome
    FROM judged
),
recovered AS (
    SELECT id,
        (SELECT count(*) FROM first_pass WHERE reason IS NULL) + row_number() OVER (ORDER BY id)
            AS ods_id,
        year, price_rub, mileage_km
    FROM second_pass
    WHERE outcome = 'recovered'
)
FROM (SELECT id, outcome FROM second_pass) LEFT JOIN recovered USING (id)
