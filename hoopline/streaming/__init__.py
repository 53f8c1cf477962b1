"""Structured Streaming jobs that incrementally update tables from the quote and box-score feeds."""
