"""Data sources: Parquet tables, topics, SQL databases and CSV exports."""
