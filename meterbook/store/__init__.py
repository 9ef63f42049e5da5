"""Parquet tables written by imports and read by reports."""
