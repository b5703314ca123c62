"""Byte-level BPE tokenization and token id files."""
