"""Structured Streaming jobs over topic records, and restart-safe sinks."""
