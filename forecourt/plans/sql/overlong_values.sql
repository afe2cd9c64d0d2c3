WITH raw AS (FROM staging_listings),
${parsed},
lengths AS (
    SELECT id, unnest(['brand', 'model', 'city', 'seller_type']) AS column_name,
        length(rtrim(unnest([brand, model, city, seller_type]), ' '))::INTEGER AS value_length,
        unnest([50, 50, 100, 50]) AS max_length
    FROM parsed
    WHERE fault IS NULL
)
FROM lengths WHERE value_length > max_length
