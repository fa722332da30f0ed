"""Structured Streaming jobs over landed hourly archive files."""
