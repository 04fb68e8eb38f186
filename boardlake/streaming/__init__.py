"""Structured Streaming jobs over captures arriving as a stream."""
