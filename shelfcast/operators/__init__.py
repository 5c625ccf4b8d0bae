"""DataFrame transformations for sales, histories and forecasts."""
