"""Feed readers for Parquet, drop folders and databases, and writers for results."""
