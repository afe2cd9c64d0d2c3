-- The `headers` of the delivered files, and as `raw` the records of those with all nine fields.
lines AS (
    SELECT file_id, unnest(found) AS line, generate_subscripts(found, 1) AS position
    FROM (
        SELECT file_id, regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') AS found
        FROM feed_files
    )
),
fields AS (
    SELECT file_id, position,
        [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS texts
    FROM lines
),
headers AS (
    SELECT file_id, texts AS names
    FROM fields
    WHERE position = 1 AND list_has_all(texts, ['listing_id', 'url', 'title', 'year', 'price',
        'mileage', 'city', 'seller_type', 'parsing_date'])
),
file_records AS (
    SELECT file_id, position, {
        'listing_id': coalesce(texts[list_position(names, 'listing_id')], ''),
        'url': coalesce(texts[list_position(names, 'url')], ''),
        'title': coalesce(texts[list_position(names, 'title')], ''),
        'year': coalesce(texts[list_position(names, 'year')], ''),
        'price': coalesce(texts[list_position(names, 'price')], ''),
        'mileage': coalesce(texts[list_position(names, 'mileage')], ''),
        'city': coalesce(texts[list_position(names, 'city')], ''),
        'seller_type': coalesce(texts[list_position(names, 'seller_type')], ''),
        'parsing_date': coalesce(texts[list_position(names, 'parsing_date')], '')
    } AS record
    FROM fields JOIN headers USING (file_id)
    WHERE position > 1
),
raw AS (
    SELECT row_number() OVER (ORDER BY file_id, position) AS id,
        CASE WHEN regexp_full_match(record.parsing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(record.parsing_date AS DATE) END AS parsing_date,
        record.url, record.title, record.price AS price_raw, record.year AS year_raw,
        record.mileage AS mileage_raw, record.city, record.seller_type,
        to_json(record)::VARCHAR AS raw_json, file_id, record
    FROM file_records
)
