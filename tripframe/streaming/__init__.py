"""Structured Streaming jobs over hourly ping folders as they arrive."""
