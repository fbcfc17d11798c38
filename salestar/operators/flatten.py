"""Lateral flatten of semi-structured cells into typed rows.

``flatten_nested`` is the Spark form of a lateral ``FLATTEN``: the cell is parsed
to a VARIANT and ``variant_explode`` emits one row per array item, or one row per
field of a bare object.  SQL NULL, JSON null, invalid JSON, scalars and empty
arrays emit nothing.  The generator runs where the cells are; it moves no data
between executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestar.functions.json_cells import EXTRACTORS, parse_cell

ELEMENT = "element"


def flatten_nested(df: DataFrame, column: str, keep: Sequence[str] = (), alias: str = ELEMENT) -> DataFrame:
    """One row per element of the JSON cell in ``column``; ``keep`` columns pass through."""
    spark = df.sparkSession
    cells = df.select(*keep, parse_cell(column).alias("_cell"))
    exploded = cells.lateralJoin(spark.tvf.variant_explode(F.col("_cell").outer()))
    return exploded.select(*keep, F.col("value").alias(alias))


def extract_fields(df: DataFrame, fields: Iterable[tuple[str, str, str]], source: str = ELEMENT,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Typed columns from element paths: ``fields`` holds (column, json key, kind)."""
    cols = [EXTRACTORS[kind](F.col(source), key).alias(name) for name, key, kind in fields]
    return df.select(*keep, *cols)


def distinct_rows(df: DataFrame) -> DataFrame:
    """De-duplicate on all columns (partial aggregation happens before the shuffle)."""
    return df.distinct()
