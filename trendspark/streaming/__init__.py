"""Structured Streaming jobs over snapshot files arriving in a folder."""
