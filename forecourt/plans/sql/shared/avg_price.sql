((2 * sum(price_rub * 100)::HUGEINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(12, 2)
