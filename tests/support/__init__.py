"""Synthetic test data and independent, single-machine reference implementations."""
