"""Readers and writers for the paginated API, page files, Parquet, JSON and catalog tables."""
