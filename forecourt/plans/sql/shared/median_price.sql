(round(quantile_cont((price_rub * 100)::BIGINT, 0.5))::BIGINT * 0.01)::DECIMAL(12, 2)
