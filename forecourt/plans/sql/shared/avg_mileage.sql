((2 * sum(mileage_km) + count(*)) // (2 * count(*)))::INTEGER
