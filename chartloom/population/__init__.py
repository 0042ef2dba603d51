"""Population-level scores, geography and patient identity."""
