"""Structured Streaming versions of the shop jobs."""
