WITH clean AS (FROM ods_listings)
${mart}
