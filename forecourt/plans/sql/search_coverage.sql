WITH offers AS (FROM ods_listings),
${search_matches},
found AS (
    SELECT search_id, count(*) AS listings, min(price_rub) AS min_price, ${avg_price} AS avg_price
    FROM matches
    GROUP BY search_id
)
SELECT search_id, coalesce(listings, 0) AS match_count, min_price, avg_price,
    greatest(coalesce(listings_count, 50) - match_count, 0) AS shortfall
FROM saved_searches LEFT JOIN found USING (search_id)
