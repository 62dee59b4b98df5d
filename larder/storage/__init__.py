"""Parquet tables written in append-only batches, small JSON journals and scratch storage."""
