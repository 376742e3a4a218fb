"""Sources: stored Parquet tables, CSV extracts, URL lists and code-list JSON."""

from statmart.sources.lake import read_extract_lines, read_observations, read_table, table_path

__all__ = ["read_extract_lines", "read_observations", "read_table", "table_path"]
