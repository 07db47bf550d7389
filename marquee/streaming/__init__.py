"""Structured Streaming jobs and the batch replay of their watermark behaviour."""
