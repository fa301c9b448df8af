"""Table-level jobs: each reads the named tables from a folder and returns a DataFrame."""
