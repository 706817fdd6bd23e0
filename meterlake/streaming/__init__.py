"""Structured Streaming versions of the cleaning job and the daily mart."""
