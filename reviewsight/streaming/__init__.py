"""Structured Streaming versions of the incremental review jobs."""
