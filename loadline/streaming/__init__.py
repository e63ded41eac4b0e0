"""Incremental jobs over the arrival log with Structured Streaming."""
