"""DataFrame operators for cleaning, joining, encoding, splitting, computing metrics and forecasting."""
