WITH ${feed_records}
SELECT parsing_date AS report_date, brand, model, count(*) AS record_count,
    ${avg_price} AS avg_price, min(price_rub) AS min_price, max(price_rub) AS max_price
FROM usable
WHERE received_at::DATE - parsing_date <= 3
GROUP BY parsing_date, brand, model
