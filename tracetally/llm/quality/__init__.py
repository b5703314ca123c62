"""Document quality scoring."""
