"""Estimates from sketches and samples, for when exact aggregation is too expensive."""
