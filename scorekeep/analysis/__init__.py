"""Read-only checks and reports. Every function takes DataFrames and returns a DataFrame."""
