-- The catalog entry that the title of each listing names.
WITH texts AS (
    SELECT id, NULL AS model_id, title AS text FROM ods_listings
    UNION ALL
    SELECT NULL, model_id, brand || ' ' || model FROM car_catalog
),
normal AS (
    SELECT id, model_id,
        trim(regexp_replace(lower(nfc_normalize(text)), '[, \t\r\n\xA0]+', ' ', 'g'), ' ') AS words
    FROM texts
),
best AS (
    SELECT DISTINCT ON (title.id) title.id, entry.model_id
    FROM (FROM normal WHERE id IS NOT NULL) title
    LEFT JOIN (FROM normal WHERE id IS NULL) entry
        ON title.words = entry.words OR starts_with(title.words, entry.words || ' ')
    ORDER BY length(entry.words) DESC, entry.model_id
)
SELECT id, model_id, brand, model FROM best LEFT JOIN car_catalog USING (model_id)
