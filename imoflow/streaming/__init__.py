"""Structured Streaming jobs for landing and price refresh."""
