WITH ${merged},
later AS (SELECT brand, model, ${mart_figures} FROM merged GROUP BY brand, model),
earlier AS (SELECT brand, model, ${mart_figures} FROM ods_listings GROUP BY brand, model)
SELECT later.*, coalesce(earlier.listings_count, 0) AS previous_count,
    earlier.avg_price AS previous_avg_price
FROM later
LEFT JOIN earlier ON later.brand IS NOT DISTINCT FROM earlier.brand
    AND later.model IS NOT DISTINCT FROM earlier.model
