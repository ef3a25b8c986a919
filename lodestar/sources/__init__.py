"""Scans: parquet tables, raw export lines and raw point lines."""
