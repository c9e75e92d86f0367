"""MLlib models for account planning. Each trains on historical data only and reports metrics."""
