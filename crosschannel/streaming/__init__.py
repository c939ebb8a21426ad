"""Structured Streaming versions of the channel reports."""
