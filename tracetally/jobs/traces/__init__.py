"""Rollups over parent-child span relationships within traces."""
