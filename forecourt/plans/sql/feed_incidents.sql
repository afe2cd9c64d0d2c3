WITH ${feed_records},
days AS (
    SELECT parsing_date AS feed_date, count(*) AS records, count(*) FILTER (fault IS NULL) AS valid
    FROM parsed
    WHERE parsing_date IS NOT NULL
    GROUP BY parsing_date
),
compared AS (
    SELECT feed_date,
        coalesce(feed_date - max(feed_date) OVER baseline - 1, 0)::INTEGER AS days_missed,
        records, avg(records) OVER baseline AS usual_records,
        ((20000 * valid + records) // (2 * records) * 0.01)::DECIMAL(5, 2) AS valid_share,
        (sum(20000 * valid + records) OVER baseline // sum(2 * records) OVER baseline * 0.01)
            ::DECIMAL(5, 2) AS usual_valid_share
    FROM days
    WINDOW baseline AS (ORDER BY feed_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *,
    CASE
        WHEN days_missed > 0 THEN 'after_gap'
        WHEN records < usual_records / 2 THEN 'low_volume'
        WHEN valid_share < usual_valid_share - 10 THEN 'bad_numbers'
        ELSE 'ok'
    END AS status
FROM compared
