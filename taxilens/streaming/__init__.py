"""Structured Streaming jobs over delivered feed lines."""
