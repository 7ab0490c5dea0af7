"""Structured Streaming jobs: incremental ingest, clean, slice and merge."""
