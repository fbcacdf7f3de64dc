"""Structured Streaming jobs. Each accepts a streaming DataFrame from any source."""
