"""Structured Streaming jobs over the live line feed and the landing folder."""
