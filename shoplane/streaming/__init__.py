"""Structured Streaming jobs over the line feed, the attribute documents and synthetic events."""
