"""Convert resource changes into business events, using the same rules for batch and streaming."""
