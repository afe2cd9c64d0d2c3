"""Structured Streaming jobs that update tables and raise alerts from the live feed."""
