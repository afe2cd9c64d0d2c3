WITH raw AS (FROM staging_listings),
${cleaned}
${mart}
