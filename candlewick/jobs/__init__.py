"""Batch jobs: each reads its input, publishes tables and reports the results."""
