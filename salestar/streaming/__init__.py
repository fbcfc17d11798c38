"""Structured Streaming jobs that keep the star and its reports current."""

from salestar.streaming import refresh

__all__ = ["refresh"]
