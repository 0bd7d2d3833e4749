"""Structured Streaming jobs that keep keyed salary tables up to date."""
