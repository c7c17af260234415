"""Structured Streaming jobs that keep moments and sketches current."""
