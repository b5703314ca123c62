"""Test suite for tracetally."""
