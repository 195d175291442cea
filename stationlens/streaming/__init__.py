"""Structured Streaming versions of the ingest jobs over landed observation lines."""
