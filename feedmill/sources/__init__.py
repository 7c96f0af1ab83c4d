"""Data sources: HTTP endpoints, logged JSON responses, CSV exports and stored tables."""
