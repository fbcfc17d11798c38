"""Column functions: JSON cell access, row measures, calendar buckets and labels."""

from salestar.functions import json_cells, measures

__all__ = ["json_cells", "measures"]
