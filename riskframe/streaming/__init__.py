"""Structured Streaming jobs that incrementally update tables from extracts, snapshots and predictions."""
