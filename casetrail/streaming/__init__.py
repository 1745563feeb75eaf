"""Structured Streaming jobs that keep case state current from the capture stream."""
