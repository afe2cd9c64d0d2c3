WITH ${feed_records},
offers AS (FROM usable),
${search_matches}
SELECT DISTINCT ON (search_id) search_id, record_id, url, parsing_date, price_rub
FROM matches
ORDER BY price_rub, record_id
