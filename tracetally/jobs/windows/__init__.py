"""Predefined tumbling-window rollups for each input type."""
