"""Exact search for the largest inner products with a vector-approximation file.

Every component is cut to one of 256 cells that hold about equally many values. The one-byte cells are stored apart from
the vectors, and only they are scanned: the edges of the cells bound every product from below and above. A vector is a
candidate while its upper bound reaches the k-th largest lower bound of the query. Exact vectors are then read for the
candidates alone, which settles the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salestar.llm.frames import marked, stored
from salestar.llm.vector_blocks import best, matrix, query_blocks, unpacked, usable, usual_length

CELLS = 256
QUERIES = 64  # compared with a block at once
VECTOR_CODE = ["code", "code_check"]


def approximate(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cell numbers of all components of whole numbers, and the edges: cell ``c`` holds values from ``edges[c]`` to below ``edges[c + 1]``."""
    ordered = np.sort(vectors, axis=0)
    edges = np.concatenate([ordered[np.arange(CELLS) * len(vectors) // CELLS], ordered[-1:] + 1])
    cells = [np.searchsorted(edges[:-1, d], vectors[:, d], side="right") - 1 for d in range(vectors.shape[1])]
    return np.stack(cells, axis=1).astype(np.uint8), edges


def _approximations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            cells, edges = approximate(matrix(batch.column("vector")).astype(np.float64))
            packed = [batch.column("row").to_numpy(), batch.column("id").to_numpy(), cells, edges]
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in packed], ["rows", "ids", "cells", "edges"])


def _bounded(k: int):
    """The rows of each block that may be among the ``k`` best of a query, with the bounds of their products."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in range(batch.num_rows):
                rows, ids = (np.frombuffer(batch.column(name)[block].as_py(), np.int64) for name in ("rows", "ids"))
                cells = np.frombuffer(batch.column("cells")[block].as_py(), np.uint8).reshape(len(rows), -1)
                edges = np.frombuffer(batch.column("edges")[block].as_py(), np.float64).reshape(CELLS + 1, -1)
                low, high = np.take_along_axis(edges[:-1], cells, 0).T, np.take_along_axis(edges[1:] - 1, cells, 0).T
                query_ids, queries = unpacked(batch.column("query_ids")[block], batch.column("query_matrix")[block])
                for start in range(0, len(queries), QUERIES):
                    asked, part = query_ids[start:start + QUERIES], queries[start:start + QUERIES]
                    above, below = np.maximum(part, 0), np.minimum(part, 0)
                    lower, upper = above @ low + below @ high, above @ high + below @ low
                    own = asked[:, None] == ids
                    lower[own] = upper[own] = -np.inf
                    sure = np.partition(lower, -k, axis=1)[:, -k] if len(rows) > k else np.full(len(part), -np.inf)
                    query, found = np.nonzero((upper >= sure[:, None]) & ~own)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                        asked[query], rows[found], lower[query, found], upper[query, found])], ["query_id", "row", "lower", "upper"])

    return run


def _without_surplus(rows: DataFrame, k: int) -> DataFrame:
    """Leave out rows that ``k`` others with the same vector and smaller ids always precede, so that ties stay few."""
    crowded = stored(rows.groupBy(*VECTOR_CODE).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > k + 1))
    flagged = marked(rows, crowded, VECTOR_CODE, "crowded")
    repeated = Window.partitionBy(*VECTOR_CODE, "id").orderBy("id")
    alike = Window.partitionBy(*VECTOR_CODE).orderBy("id")
    few = (flagged.filter("crowded").withColumn("n", F.row_number().over(repeated)).filter(F.col("n") <= k)
           .withColumn("n", F.dense_rank().over(alike)).filter(F.col("n") <= k + 1))
    return flagged.filter("NOT crowded").select("id", "vector").unionAll(few.select("id", "vector"))


def candidates(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id`` and ``row`` of all that may be among the ``k`` best of a query, from the approximations alone."""
    blocks = stored(rows.mapInArrow(_approximations, "rows binary, ids binary, cells binary, edges binary"))
    bounded = stored(blocks.crossJoin(query_blocks(queries)).mapInArrow(_bounded(k), "query_id long, row long, lower double, upper double"))
    lowest = bounded.select("query_id", F.col("row").alias("vec_id"), F.col("lower").alias("score"))
    limits = best(lowest, k, F.desc("score")).filter(F.col("rank") == k).select("query_id", F.col("score").alias("limit"))
    reached = F.col("limit").isNull() | (F.col("upper") >= F.col("limit"))
    return bounded.join(limits, "query_id", "left").filter(reached).select("query_id", "row")


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, vec_id: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``, exactly.

    Components are compared as the integers ``floor(scale * x)``. Returns ``query_id``, ``rank``, ``vec_id`` and
    ``score``, ties by smaller id; a score beyond the range of a long is NULL and comes last. Rows with the query's own
    id are no candidates; any other row counts, also one that repeats another. A repeated query id is asked once, with the
    smallest of its vectors. Vectors that are NULL or empty, hold a NULL or non-finite component or differ from the usual length take no part.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale)).alias("vector")
    known = usable(vectors, vec_id, vector)
    fits = F.size("vector") == F.lit(usual_length(known))
    rows = known.filter(fits).select("id", whole).select("*", F.xxhash64("vector").alias("code"), F.hash("vector").alias("code_check"))
    rows = stored(_without_surplus(rows, k).withColumn("row", F.monotonically_increasing_id()))
    asked = stored(usable(queries, vec_id, vector).filter(fits).select("id", whole).groupBy("id").agg(F.min("vector").alias("vector")))
    product = F.aggregate(F.zip_with("vector", "query", F.try_multiply), F.lit(0).cast("long"), F.try_add)
    scored = (candidates(rows, asked, k).join(rows.select("row", F.col("id").alias("vec_id"), "vector"), "row")
              .join(asked.select(F.col("id").alias("query_id"), F.col("vector").alias("query")), "query_id")
              .select("query_id", "vec_id", product.alias("score")))
    return best(scored, k, F.desc("score"))
