"""Structured Streaming form of the ingest feeds."""
