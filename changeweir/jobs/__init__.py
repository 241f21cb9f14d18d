"""Batch jobs that read and write tables. Each is safe to retry after any failure."""
