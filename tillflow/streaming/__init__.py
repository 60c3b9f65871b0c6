"""Structured Streaming jobs. Each ``start_*`` function starts a query that processes all available data, then stops."""
