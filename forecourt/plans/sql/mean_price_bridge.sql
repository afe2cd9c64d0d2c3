WITH raw AS (FROM staging_listings),
${cleaned},
earlier AS (
    SELECT {'url': url, 'brand': brand, 'model': model} AS listing, min(price_rub) AS old_price
    FROM ods_listings
    WHERE url IS NOT NULL
    GROUP BY ALL
),
later AS (
    SELECT {'url': url, 'brand': brand, 'model': model} AS listing, price_rub AS new_price
    FROM clean
    WHERE url IS NOT NULL
),
listings AS (
    SELECT listing['brand'] AS brand, listing['model'] AS model, old_price, new_price,
        old_price + new_price IS NOT NULL AS stays
    FROM earlier FULL JOIN later USING (listing)
)
SELECT brand, model, count(old_price) AS old_count, count(*) FILTER (stays) AS stayed_count,
    count(new_price) AS new_count, avg(old_price) AS old_avg_price,
    avg(old_price) FILTER (stays) - avg(old_price) AS departures_effect,
    avg(new_price - old_price) AS repricing_effect,
    avg(new_price) - avg(new_price) FILTER (stays) AS arrivals_effect,
    avg(new_price) AS new_avg_price
FROM listings
GROUP BY brand, model
