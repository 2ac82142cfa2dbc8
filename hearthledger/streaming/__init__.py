"""Incremental table updates with Structured Streaming."""
