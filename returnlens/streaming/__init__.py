"""Incremental versions of the ingest, report and quality jobs (Structured Streaming)."""
