"""Data source readers.

Every `scan_*` function accepts a path to either raw files or a Parquet table (a path ending in `.parquet`) into which
those files were ingested, and returns the same columns in both cases.
"""
