"""Structured Streaming jobs over the ping feed, read in arrival order."""
