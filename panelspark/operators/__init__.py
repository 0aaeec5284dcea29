"""DataFrame-to-DataFrame operators over factor panels and forecasts."""
