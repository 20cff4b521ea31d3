"""Incremental jobs on Structured Streaming: ingest, upsert and career rates."""
