"""Structured Streaming jobs over the review stream and the change feed."""
