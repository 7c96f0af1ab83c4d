"""Data quality checks and alerts for fetched feeds and stored tables."""
