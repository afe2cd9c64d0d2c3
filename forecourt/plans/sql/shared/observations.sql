-- The last usable record of each url and day, and the last of those in each week.
${feed_records},
observations AS (
    SELECT * EXCLUDE (received_at)
    FROM usable
    QUALIFY 1 = row_number() OVER (
        PARTITION BY url, parsing_date ORDER BY received_at DESC, record_id DESC)
),
weekly AS (
    SELECT *, date_trunc('week', parsing_date)::DATE AS week_start
    FROM observations
    QUALIFY 1 = row_number() OVER (PARTITION BY url, week_start ORDER BY parsing_date DESC)
)
