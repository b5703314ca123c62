"""Service-level metrics computed from the flat span table."""
