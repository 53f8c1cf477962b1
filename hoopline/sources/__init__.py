"""I/O for Parquet tables, CSV files, file deliveries and the shared working directory."""
