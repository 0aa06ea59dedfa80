"""Jobs that measure, track and report data quality for the marketplace tables."""
