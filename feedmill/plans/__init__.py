"""Refresh plans declared in YAML: tables, their dependencies and their transformations."""
