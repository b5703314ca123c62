"""Structured Streaming query execution and streaming rollups."""
