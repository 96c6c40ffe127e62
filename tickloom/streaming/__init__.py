"""Structured Streaming jobs that restart without losing or duplicating rows."""
