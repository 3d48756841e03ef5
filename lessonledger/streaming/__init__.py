"""Structured Streaming jobs. None uses a watermark, so late-arriving lessons are never dropped."""
