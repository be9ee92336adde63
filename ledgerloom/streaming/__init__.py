"""Structured Streaming jobs over landed change-capture and queue messages."""
