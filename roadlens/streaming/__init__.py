"""Structured Streaming jobs that keep crash tables and counts current as records arrive."""
