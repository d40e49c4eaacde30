"""Reading landed tables and raw CSV exports, landing exports as Parquet,
atomic versioned table writes and size-checked broadcasts."""
