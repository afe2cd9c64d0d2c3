WITH ${feed_records},
days AS (
    SELECT url, parsing_date AS day, day - lag(day) OVER (PARTITION BY url ORDER BY day) AS gap
    FROM (SELECT DISTINCT url, parsing_date FROM usable)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY url ORDER BY day) AS spell FROM days
)
SELECT url, min(day) AS spell_start, max(day) AS spell_end, count(*) AS days_seen,
    spell_end + 3 < (SELECT max(parsing_date) FROM usable) AS closed
FROM numbered
GROUP BY url, spell
