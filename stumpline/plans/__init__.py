"""Whole jobs built from the operators: ingest, refreshes, studies and model training."""
