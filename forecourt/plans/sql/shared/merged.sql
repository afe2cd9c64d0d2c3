-- The stored ODS after the clean rows of the staged batch are `merged` into it.
raw AS (FROM staging_listings),
${cleaned},
updates AS (
    SELECT batch.* REPLACE (stored.id AS id, stored.created_at AS created_at)
    FROM clean batch JOIN ods_listings stored ON batch.url = stored.url
    WHERE (batch.parsing_date < stored.parsing_date) IS NOT TRUE
),
merged AS (
    FROM updates
    UNION ALL
    FROM ods_listings ANTI JOIN updates USING (id)
    UNION ALL
    SELECT * REPLACE (
        (SELECT coalesce(max(id), 0) FROM ods_listings) + row_number() OVER (ORDER BY id) AS id)
    FROM clean ANTI JOIN ods_listings USING (url)
    WHERE url IS NOT NULL
)
