"""Structured Streaming jobs. All can be stopped and restarted without losing or duplicating rows."""
