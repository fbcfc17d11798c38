"""Table operators: flatten, high-water-mark loads and merges, label joins, checks, trends."""

from salestar.operators import flatten, incremental, labels, quality, trend

__all__ = ["flatten", "incremental", "labels", "quality", "trend"]
