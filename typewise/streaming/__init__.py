"""Structured Streaming jobs: imports of arriving export files and running aggregates."""
