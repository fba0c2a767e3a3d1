"""Structured Streaming jobs over the feed of pair reports."""
