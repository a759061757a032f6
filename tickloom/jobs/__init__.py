"""Batch jobs that write tables or topics. Each job is safe to rerun after a failure."""
