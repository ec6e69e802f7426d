"""Structured Streaming jobs that keep the clean journal current."""
