"""Rollups of JSON span records, driven by a config table."""
