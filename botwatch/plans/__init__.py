"""Query plans over the archive tables: each function takes (spark, folder) and returns a DataFrame."""
