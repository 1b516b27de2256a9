"""Structured Streaming producers and consumers of the tracking topic."""
