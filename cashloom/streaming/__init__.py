"""Structured Streaming jobs that incrementally update stored tables.

Ledger entries can arrive in any date order, so no job sets a watermark or drops late data.
"""
