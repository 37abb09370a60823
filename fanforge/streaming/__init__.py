"""Structured Streaming versions of the loads and feed monitors."""
