WITH raw AS (FROM staging_listings),
${cleaned},
mart AS (${mart}),
layers (table_name, row_count, names) AS (
    VALUES
        ('staging', (SELECT count(*) FROM raw), ['id', 'parsing_date', 'url', 'title', 'price_raw',
            'year_raw', 'mileage_raw', 'city', 'seller_type', 'raw_json']),
        ('ods', (SELECT count(*) FROM clean), ['id', 'parsing_date', 'url', 'title', 'brand',
            'model', 'year', 'price_rub', 'mileage_km', 'city', 'seller_type', 'created_at']),
        ('mart', (SELECT count(*) FROM mart), ['id', 'report_date', 'brand', 'model', 'avg_price',
            'median_price', 'min_price', 'max_price', 'listings_count', 'avg_mileage_km'])
),
cells AS (
    SELECT 'staging' AS table_name, * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw) ON *)
    UNION ALL
    SELECT 'ods', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM clean) ON *)
    UNION ALL
    SELECT 'mart', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM mart) ON *)
)
SELECT table_name, name AS column_name, name = 'id' AS primary_key,
    table_name = 'ods' AND name = 'url' AS unique_key,
    CASE
        WHEN table_name = 'staging' THEN NULL
        WHEN name IN ('brand', 'model', 'seller_type') THEN 50
        WHEN name = 'city' THEN 100
    END AS max_length,
    row_count, row_count - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
    CASE WHEN name NOT IN ('parsing_date', 'report_date', 'created_at') THEN coalesce(sum(
        CASE WHEN regexp_full_match(name, 'id|year|listings_count|price_rub|.*_price|.*_km')
            THEN try_cast(value AS DECIMAL(38, 2)) ELSE length(value) END), 0)
    END AS control_total
FROM (SELECT table_name, row_count, unnest(names) AS name FROM layers)
LEFT JOIN cells USING (table_name, name)
GROUP BY table_name, name, row_count
