-- Every pair of a saved search and a row of `offers` that it matches.
matches AS (
    SELECT search.search_id, coalesce(search.listings_count, 50) AS wanted, offers.*
    FROM saved_searches search
    JOIN offers ON lower(split_part(title, ',', 1)) = lower(search.brand || ' ' || search.model)
    LEFT JOIN city_regions place ON place.city = offers.city
    WHERE (min_year IS NULL OR year >= min_year) AND (max_year IS NULL OR year <= max_year)
        AND (search.region IS NULL OR search.region = place.region)
)
