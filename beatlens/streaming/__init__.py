"""Structured Streaming jobs over newly published report rows."""
