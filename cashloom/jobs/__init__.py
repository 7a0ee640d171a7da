"""Batch write jobs. Each is idempotent and publishes its tables in a single commit."""
