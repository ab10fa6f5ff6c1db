"""Restartable Structured Streaming jobs over quotes, quote pages and bars."""
