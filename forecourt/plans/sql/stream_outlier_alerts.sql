WITH ${feed_records},
segments AS (
    SELECT brand, model, year, avg(price_rub) AS mean, stddev_samp(price_rub) AS deviation
    FROM ods_listings
    GROUP BY brand, model, year
    HAVING count(*) >= 5 AND min(price_rub) < max(price_rub)
)
SELECT record_id, url, parsing_date, price_rub, (price_rub - mean) / deviation AS z_score
FROM usable JOIN segments USING (brand, model, year)
WHERE round(abs(z_score), 11) > 2
