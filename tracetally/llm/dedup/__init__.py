"""Deduplication of repeated passages and near-duplicate documents."""
