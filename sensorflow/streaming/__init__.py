"""Structured Streaming jobs: the window job, ingest jobs and the running summary."""
