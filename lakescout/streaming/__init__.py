"""Structured Streaming jobs that keep a catalog store up to date."""
