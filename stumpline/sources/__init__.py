"""Readers, page extraction, sinks and the ingest ledger."""
