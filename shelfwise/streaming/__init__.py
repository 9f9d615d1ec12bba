"""Structured Streaming versions of the cleaning, upsert and carrier jobs."""
