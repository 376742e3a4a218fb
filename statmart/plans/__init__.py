"""Queries and jobs. Each ``run_*`` function takes (spark, tables_dir) and returns a DataFrame."""
