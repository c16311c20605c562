"""Restartable Structured Streaming jobs, each maintaining its tables in a directory."""
