"""DuckDB reference SQL for the expected export contents."""

CSV_SPLIT_SINK = "SELECT split, * EXCLUDE (split, helpful, loaded_at) FROM reviews"
