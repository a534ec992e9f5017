"""Structured Streaming jobs: feed archives as they land, and upload notices."""
