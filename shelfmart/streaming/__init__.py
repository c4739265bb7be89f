"""Structured Streaming jobs over staging lines landing as files."""
