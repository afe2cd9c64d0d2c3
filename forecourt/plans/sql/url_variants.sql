WITH spellings AS (
    SELECT url, count(*) AS uses,
        rtrim(lower(trim(regexp_extract(url, '^[^?#]*'), ' ')), '/') AS canonical_url
    FROM listing_feed
    WHERE url <> ''
    GROUP BY url
)
SELECT canonical_url, first(url ORDER BY uses DESC, url) AS usual_url, count(*) AS spellings,
    sum(uses)::BIGINT AS row_count, (sum(uses) - max(uses))::BIGINT AS stray_count
FROM spellings
GROUP BY canonical_url
HAVING count(*) > 1
