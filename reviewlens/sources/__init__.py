"""Readers and writers: declared-schema Parquet scans, headed CSV sheets, atomic publishing."""
