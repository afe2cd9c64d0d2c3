WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM listing_feed UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        listing_id, url, title, year, price, mileage, city, seller_type, parsing_date))
    GROUP BY ALL
),
names AS (
    SELECT unnest(['listing_id', 'url', 'title', 'year', 'price', 'mileage', 'city', 'seller_type',
        'parsing_date']) AS column_name
)
SELECT column_name,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empty_count,
    count(value) AS distinct_count, max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value <> '') AS top_value,
    coalesce(max(n) FILTER (value <> ''), 0) AS top_count
FROM names LEFT JOIN counts USING (column_name)
GROUP BY column_name
