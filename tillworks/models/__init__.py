"""Models trained on sales data: segments, propensities, offers, ratings and forecasts."""
