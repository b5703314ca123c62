"""Readers and decoders that convert tables, topics and payloads to one row per span or record."""
