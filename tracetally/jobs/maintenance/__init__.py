"""Jobs that load and maintain the target table."""
