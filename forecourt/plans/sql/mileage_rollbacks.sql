WITH ${observations},
below AS (
    SELECT url, seen.parsing_date AS day, seen.mileage_km AS km, max(earlier.mileage_km) AS most
    FROM observations seen JOIN observations earlier USING (url)
    WHERE earlier.parsing_date < seen.parsing_date AND earlier.mileage_km > seen.mileage_km
    GROUP BY ALL
)
SELECT url, min(day) AS first_rollback, arg_min(most, day) AS mileage_before,
    arg_min(km, day) AS mileage_after, max(most - km) AS max_shortfall_km, count(*) AS days_below
FROM below
GROUP BY url
