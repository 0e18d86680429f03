"""Structured Streaming ingest of order messages."""
