"""Structured Streaming jobs over pings landing delivery by delivery."""
