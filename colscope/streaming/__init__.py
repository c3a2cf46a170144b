"""Structured Streaming versions of the request jobs."""
