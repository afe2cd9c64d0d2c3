-- DuckDB measures edits in bytes, so each pair is respelt with one ASCII letter per character.
WITH entries AS (SELECT model_id, lower(brand || ' ' || model) AS name FROM car_catalog),
unknown AS (
    SELECT trim(lower(split_part(title, ',', 1)), ' ') AS car_name, count(*) AS listings_count
    FROM ods_listings
    WHERE car_name <> '' AND car_name NOT IN (SELECT name FROM entries)
    GROUP BY car_name
),
pairs AS (
    SELECT car_name, model_id, string_split(car_name || name, '') AS letters,
        levenshtein(
            array_to_string([chr(list_position(letters, c))
                FOR c IN string_split(car_name, '')], ''),
            array_to_string([chr(list_position(letters, c)) FOR c IN string_split(name, '')], '')
        )::INTEGER AS edit_distance
    FROM unknown JOIN entries ON abs(length(car_name) - length(name)) <= 2
),
nearest AS (
    SELECT DISTINCT ON (car_name) car_name, model_id, edit_distance
    FROM pairs
    WHERE edit_distance <= 2
    ORDER BY edit_distance, model_id
)
FROM unknown LEFT JOIN nearest USING (car_name)
