SELECT title, count(*) AS estimated_count, sum(count(*)) OVER ()::BIGINT AS total_count
FROM listing_feed
WHERE title <> ''
GROUP BY title
QUALIFY estimated_count >= 0.002 * total_count
