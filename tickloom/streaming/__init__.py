"""Structured Streaming jobs.

Each `start_...` function takes a dedicated checkpoint folder and returns a query that the caller can stop
and later restart. With `trigger_seconds=None`, the query processes all available data and then terminates.
"""
