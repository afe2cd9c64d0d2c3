"""Models trained on market data: prices, seller types, sales, segments and forecasts."""
