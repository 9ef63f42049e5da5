"""Streaming jobs that keep the stored tables up to date.

Billing corrections from providers can arrive months late, so these jobs do not use watermarks. The final
tables are the same regardless of arrival order, batching or number of restarts.
"""
