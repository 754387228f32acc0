"""Structured Streaming jobs. Each takes input and output locations and returns the started query."""
