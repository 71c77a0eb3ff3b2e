"""Structured Streaming versions of the upsert jobs."""
