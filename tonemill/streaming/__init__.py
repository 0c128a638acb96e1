"""Structured Streaming jobs for incoming reviews and texts."""
