"""Scans and sinks for the CSV, JSON and Parquet layouts of the listing zones."""
