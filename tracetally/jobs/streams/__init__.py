"""Additional streaming jobs over spans and records."""
