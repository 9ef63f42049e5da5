"""Batch jobs that write data: imports, migrations and report publishing."""
