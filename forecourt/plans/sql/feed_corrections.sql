WITH ${feed_records},
versions AS (FROM parsed SEMI JOIN usable USING (record_id)),
original AS (
    SELECT DISTINCT ON (url, listing_id, parsing_date) *, [listing_id] AS site_id FROM versions
    ORDER BY received_at, record_id
),
latest AS (
    SELECT DISTINCT ON (url, listing_id, parsing_date) *, [listing_id] AS site_id FROM versions
    ORDER BY received_at DESC, record_id DESC
)
SELECT parsing_date AS feed_date, count(*) AS observations,
    count(*) FILTER (latest.record_id <> original.record_id) AS corrected,
    count(*) FILTER (latest.price_rub <> original.price_rub) AS price_changes,
    count(*) FILTER (latest.mileage_km <> original.mileage_km) AS mileage_changes,
    count(*) FILTER (latest.title IS DISTINCT FROM original.title) AS title_changes,
    ((2 * sum(abs(latest.price_rub - original.price_rub) * 100)::HUGEINT + price_changes)
        // nullif(2 * price_changes, 0) * 0.01)::DECIMAL(12, 2) AS avg_price_shift,
    max(latest.received_at::DATE - parsing_date)::INTEGER AS settled_after_days
FROM original JOIN latest USING (url, site_id, parsing_date)
GROUP BY parsing_date
