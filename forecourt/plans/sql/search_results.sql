WITH offers AS (FROM ods_listings),
${search_matches}
SELECT search_id,
    row_number() OVER (PARTITION BY search_id ORDER BY price_rub, id)::INTEGER AS result_rank,
    id, price_rub, year, city
FROM matches
QUALIFY result_rank <= wanted
