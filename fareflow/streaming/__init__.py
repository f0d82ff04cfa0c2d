"""Checkpointed Structured Streaming jobs over the ride feed and history files."""
