WITH ${feed_records},
accepted AS (
    FROM usable
    QUALIFY parsing_date = max(parsing_date) OVER (PARTITION BY url ORDER BY received_at, record_id)
)
SELECT record_id, url, parsing_date,
    lag(price_rub) OVER (PARTITION BY url ORDER BY received_at, record_id) AS old_price,
    price_rub AS new_price
FROM accepted
QUALIFY new_price < old_price AND new_price <= 0.95 * old_price
