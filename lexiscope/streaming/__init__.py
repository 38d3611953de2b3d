"""Restartable Structured Streaming jobs over the page and score topics."""
