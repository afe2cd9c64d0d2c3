WITH counts AS (
    SELECT seller_type, band_from, count(*) AS total,
        count(*) FILTER (least(floor(price_rub)::BIGINT // 250000, 39) * 250000 = band_from)
            AS inside,
        sum(inside) OVER (PARTITION BY seller_type ORDER BY band_from) AS so_far
    FROM ods_listings, range(0, 10000000, 250000) bands(band_from)
    GROUP BY seller_type, band_from
)
SELECT seller_type, band_from, inside AS listings_count,
    ((20000 * inside + total) // (2 * total) * 0.01)::DECIMAL(5, 2) AS share,
    ((20000 * so_far + total) // (2 * total) * 0.01)::DECIMAL(5, 2) AS cumulative_share
FROM counts
