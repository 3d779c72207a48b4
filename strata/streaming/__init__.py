"""Structured Streaming jobs over message-bus records."""
