"""End-to-end jobs: each reads its input tables and returns a DataFrame."""
