"""Structured Streaming jobs over files that arrive in a landing folder."""
