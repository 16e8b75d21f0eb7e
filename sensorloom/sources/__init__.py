"""Data sources: Parquet datasets, message topics and replays."""
