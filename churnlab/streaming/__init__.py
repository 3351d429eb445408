"""Structured Streaming jobs over the campaign-contact feed."""
