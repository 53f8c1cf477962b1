"""Parquet tables with atomic upserts, and the log and feature stores built on them."""
