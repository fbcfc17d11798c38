"""Vectors packed in blocks, so that searches compare whole matrices, and the merging of what the blocks find."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salestar.llm.frames import stored

BLOCK = 4096
QUERY_BLOCK = 1024


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows whose vector has components, all of them finite numbers."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .filter("id IS NOT NULL AND size(vector) > 0").filter(finite))


def usual_length(rows: DataFrame) -> int | None:
    """The most frequent number of components among usable rows, the smallest if several are; None without rows."""
    return rows.agg(F.mode(F.size("vector"), True)).first()[0]


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def packed(vectors: DataFrame, block: int = BLOCK, prefix: str = "") -> DataFrame:
    """Blocks of neighbouring rows: ``ids`` and ``matrix`` as bytes, with ``prefix`` before the names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block):
                part = batch.slice(start, block)
                yield pa.RecordBatch.from_arrays([
                    pa.array([part.column("id").to_numpy().astype(np.int64).tobytes()], pa.binary()),
                    pa.array([matrix(part.column("vector")).astype(np.float64).tobytes()], pa.binary())],
                    [prefix + "ids", prefix + "matrix"])

    return vectors.select("id", "vector").mapInArrow(run, f"{prefix}ids binary, {prefix}matrix binary")


def query_blocks(queries: DataFrame) -> DataFrame:
    """Stored queries in even blocks."""
    return stored(packed(queries.repartition(max(1, math.ceil(queries.count() / QUERY_BLOCK))), QUERY_BLOCK, "query_"))


def unpacked(ids: pa.Scalar, values: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids.as_py(), np.int64)
    return numbers, np.frombuffer(values.as_py(), np.float64).reshape(len(numbers), -1)


def best(found: DataFrame, k: int, order: Column) -> DataFrame:
    """The first ``k`` rows of each query by ``order``, ties by smaller id, ranked from 1.

    Spark keeps ``k`` rows of a query in each task before it shuffles them.
    """
    window = Window.partitionBy("query_id").orderBy(order, "vec_id")
    return (found.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
