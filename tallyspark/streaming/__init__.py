"""Incremental versions of the cleaning and ingest jobs on Structured Streaming."""
