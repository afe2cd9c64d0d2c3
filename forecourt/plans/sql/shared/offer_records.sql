-- The collected offers as the staged rows `raw`.
${offer_feed},
raw AS (
    SELECT row_number() OVER () AS id, parsing_date::DATE AS parsing_date, url, title,
        price AS price_raw, year AS year_raw, mileage AS mileage_raw, city, seller_type
    FROM feed
)
