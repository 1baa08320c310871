"""Structured Streaming jobs. Late data is never dropped; duplicates, ordering and restarts do not affect results."""
