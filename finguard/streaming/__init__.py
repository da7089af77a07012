"""Structured Streaming versions of the detection rules."""
