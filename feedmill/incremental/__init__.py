"""Incremental batch loads that apply new fetches to a stored table without a full rebuild."""
