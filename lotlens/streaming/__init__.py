"""Structured Streaming versions of cleaning and of both reports."""
