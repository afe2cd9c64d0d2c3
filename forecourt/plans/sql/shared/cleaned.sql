-- Splits the staged rows of `raw` into `clean` ODS rows and those `judged` to have a reason.
${parsed},
judged AS (
    SELECT *,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN is_overlong THEN 'overlong'
            WHEN url IS NOT NULL AND id > min(id) FILTER (fault IS NULL AND NOT is_overlong)
                OVER (PARTITION BY url) THEN 'duplicate_url'
        END AS reason
    FROM parsed
),
clean AS (
    SELECT row_number() OVER (ORDER BY id) AS id, parsing_date, url, title,
        brand[:50] AS brand, model[:50] AS model, year, price_rub, mileage_km,
        city[:100] AS city, seller_type[:50] AS seller_type,
        TIMESTAMP '2024-06-01 08:00:00' AS created_at
    FROM judged
    WHERE reason IS NULL
)
