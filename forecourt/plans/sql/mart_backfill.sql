WITH ${observations}
SELECT parsing_date AS report_date, brand, model, ${mart_figures}
FROM observations
GROUP BY parsing_date, brand, model
