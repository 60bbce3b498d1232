"""Structured Streaming jobs over the article topic and the raw lake."""
