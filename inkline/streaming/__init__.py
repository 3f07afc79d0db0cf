"""Structured Streaming jobs over landed files, with checkpoints for restart."""
