WITH RECURSIVE passes AS (
    SELECT brand, model, count(*) AS listings_count, list(price_rub) AS prices,
        0 AS pass, 0 AS rounds
    FROM ods_listings
    GROUP BY brand, model
    UNION ALL
    SELECT brand, model, listings_count, kept, pass + 1, rounds + (len(kept) < len(prices))::INTEGER
    FROM (
        SELECT *, [price FOR price IN prices
            IF (round(abs(price - mean) / deviation, 11) > 2) IS NOT TRUE] AS kept
        FROM (
            SELECT *, list_avg(prices) AS mean, nullif(list_stddev_samp(prices), 0) AS deviation
            FROM passes
            WHERE pass < 5
        )
    )
)
SELECT brand, model, listings_count, count(*) AS kept_count, rounds, ${avg_price} AS avg_price,
    min(price_rub) AS min_price, max(price_rub) AS max_price
FROM (SELECT * EXCLUDE (prices), unnest(prices) AS price_rub FROM passes WHERE pass = 5)
GROUP BY brand, model, listings_count, rounds
