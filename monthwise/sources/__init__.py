"""Readers and writers: Parquet tables, raw CSV, reports, JSON and snapshots."""
