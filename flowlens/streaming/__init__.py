"""Structured Streaming feeds and sinks used by the streaming jobs."""
