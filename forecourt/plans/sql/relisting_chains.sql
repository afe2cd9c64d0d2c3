WITH RECURSIVE ${observations},
firsts AS (SELECT DISTINCT ON (url) * FROM observations ORDER BY parsing_date),
lasts AS (SELECT DISTINCT ON (url) * FROM observations ORDER BY parsing_date DESC),
links AS (
    SELECT DISTINCT ON (firsts.url) firsts.url, lasts.url AS previous_url
    FROM firsts JOIN lasts USING (brand, model, year, city)
    WHERE brand <> '' AND model <> '' AND city <> ''
        AND firsts.parsing_date - lasts.parsing_date BETWEEN 1 AND 14
        AND firsts.mileage_km - lasts.mileage_km BETWEEN 0 AND 100
    ORDER BY lasts.parsing_date DESC, lasts.url
),
walks AS (
    SELECT url, previous_url, previous_url AS first_url, 1 AS relist_count FROM links
    UNION ALL
    SELECT walks.url, walks.previous_url, links.previous_url, relist_count + 1
    FROM walks JOIN links ON links.url = first_url
)
SELECT walks.*, (lasts.parsing_date - firsts.parsing_date + 1)::INTEGER AS total_days
FROM walks JOIN lasts ON lasts.url = walks.url JOIN firsts ON firsts.url = first_url
WHERE first_url NOT IN (SELECT url FROM links)
