"""Storage layer: versioned Parquet tables, CSV exports and scratch space."""
