"""Domain jobs: each reads raw tables, applies operators and returns a DataFrame."""
