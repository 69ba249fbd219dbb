"""Incremental processing of readings as they arrive (Structured Streaming)."""
