"""Structured Streaming jobs that keep silver tables and indicators current."""
