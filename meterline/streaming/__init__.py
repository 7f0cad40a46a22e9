"""Structured Streaming jobs over the trip topic."""
