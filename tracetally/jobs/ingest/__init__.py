"""Ingestion of raw messages and records into flat tables, with reports on malformed input."""
