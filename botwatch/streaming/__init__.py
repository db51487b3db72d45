"""Structured Streaming jobs: ingest, parse, stateful intervals, counts, the serving cascade."""
