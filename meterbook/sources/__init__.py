"""Readers for input tables, download folders, ZIP archives and large CSV files."""
