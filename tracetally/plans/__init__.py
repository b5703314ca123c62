"""Rollup and table specifications, validated before any data is read."""
