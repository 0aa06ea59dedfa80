"""Models trained on the marketplace tables, and their batch scoring jobs."""
