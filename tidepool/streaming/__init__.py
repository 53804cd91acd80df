"""Structured Streaming jobs: running counts, de-duplication and watermarked windows."""
