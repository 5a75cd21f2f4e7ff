"""Ingestion jobs that load tables directly from raw files."""
