"""Structured Streaming jobs that continuously load and monitor data from file sources."""
