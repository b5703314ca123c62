"""Data quality reports on input defects and delays that distort rollups."""
