"""Structured Streaming jobs over landed extract files."""
