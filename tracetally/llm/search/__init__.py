"""Nearest-neighbour vector search and benchmark contamination detection."""
