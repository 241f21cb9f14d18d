"""Data I/O: readers with explicit schemas, and Parquet tables with atomic writes."""
