"""Nearest neighbours from several shifted Hilbert curves.

Vectors are projected to a few random dimensions, shifted, and put in the order of a Hilbert curve, which keeps close
points close together. Spark range-partitions each order; every query is compared with the vectors around it on every
curve, and the findings are merged and reranked by their true distance.

The curves alone miss neighbours when vectors fill all dimensions evenly. Their findings then serve as a limit: blocks
of vectors along the first curve are searched too unless their bounding sphere lies beyond the query's k-th distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestar.llm import hilbert
from salestar.llm.frames import stored
from salestar.llm.vector_blocks import best, matrix, packed, query_blocks, unpacked, usable, usual_length

CURVES = 4
DIMENSIONS = 8
BITS = 7
WINDOW = 200
FOUND = "query_id long, vec_id long, row long, score double"


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys of unit-scaled vectors on one curve, each with its own projection and shift."""
    random = np.random.default_rng(curve)
    flat = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ random.normal(size=(vectors.shape[1], DIMENSIONS))
    place = 0.5 + np.arctan(flat) / np.pi + random.random(DIMENSIONS)  # between 0 and 2
    return hilbert.keys((place * (1 << BITS - 1)).astype(np.int64), BITS)


def _nearest(query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of the nearest vectors of a block, ties by smaller id."""
    distance = np.sqrt(((vectors - query) ** 2).sum(axis=1))
    distance[ids == query_id] = np.inf
    limit = np.partition(distance, k - 1)[k - 1] if len(ids) > k else np.inf
    near = np.flatnonzero((distance <= limit) & (distance < np.inf))
    near = near[np.lexsort((ids[near], distance[near]))[:k]]
    return near, distance[near]


def _batch(ids: np.ndarray, rows: np.ndarray, found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """What was found among these rows: per query its id, the places of its neighbours and their distances."""
    join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
    places = join([places for _, places, _ in found], np.int64)
    return pa.RecordBatch.from_arrays([
        pa.array(join([np.full(len(places), query) for query, places, _ in found], np.int64)), pa.array(ids[places]),
        pa.array(rows[places]), pa.array(join([scores for *_, scores in found], np.float64))], ["query_id", "vec_id", "row", "score"])


def _windows(k: int):
    """Compare each query with its neighbours in the order of the partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        done = 0  # rows of ``held`` whose queries are answered
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            ready = held.num_rows - WINDOW
            if ready > done:
                yield _answers(held, done, ready, k)
                start = max(0, ready - WINDOW)
                held, done = held.slice(start), ready - start
        if held is not None:
            yield _answers(held, done, held.num_rows, k)

    return run


def _answers(held: pa.Table, start: int, stop: int, k: int) -> pa.RecordBatch:
    table = held.combine_chunks()
    ids, vectors = table.column("id").to_numpy(), matrix(table.column("vector").combine_chunks())
    asked = start + np.flatnonzero(table.column("asked").to_numpy()[start:stop])
    rows, found = table.column("row").to_numpy(), []
    for row in asked:
        first = max(0, row - WINDOW)
        around = slice(first, row + WINDOW + 1)
        places, distances = _nearest(ids[row], vectors[row], ids[around], vectors[around], k)
        found.append((rows[row], first + places, distances))
    return _batch(ids, rows, found)


def _within_limits(k: int):
    """Search the blocks whose bounding sphere reaches into the k-th distance found so far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, vectors = unpacked(batch.column("ids")[row], batch.column("matrix")[row])
                vectors, rows = vectors[:, :-1], vectors[:, -1].astype(np.int64)
                query_ids, queries = unpacked(batch.column("query_ids")[row], batch.column("query_matrix")[row])
                queries, limits = queries[:, :-1], queries[:, -1]
                centre = vectors.mean(axis=0)
                radius = np.sqrt(((vectors - centre) ** 2).sum(axis=1).max())
                reach = np.sqrt(((queries - centre) ** 2).sum(axis=1)) - radius <= limits * (1 + 1e-9)
                yield _batch(ids, rows, [(query_ids[q], *_nearest(query_ids[q], queries[q], ids, vectors, k)) for q in np.flatnonzero(reach)])

    return run


def search(vectors: DataFrame, asked: str, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows by Euclidean distance for every row whose id satisfies ``asked``, an SQL condition on ``id``.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score`` (the distance), ties by smaller id. Rows with the query's
    own id are no candidates; any other row counts, also one that repeats another. A repeated query id is asked once, with the
    smallest of its vectors. Vectors that are NULL, empty or zero, hold a NULL or non-finite component or differ from the usual length take no part.
    """
    rows = usable(vectors, vec_id, vector).filter(F.exists("vector", lambda x: x != 0))
    rows = (rows.filter(F.size("vector") == F.lit(usual_length(rows)))
            .select("*", F.expr(asked).alias("asked"), F.monotonically_increasing_id().alias("row")))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for curve in range(CURVES):
                    keys = curve_keys(matrix(batch.column("vector")), curve)
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(batch.num_rows, curve, np.int32)), pa.array(keys)],
                                                     [*batch.schema.names, "curve", "key"])

    placed = stored(rows.mapInArrow(keyed, "id long, vector array<double>, asked boolean, row long, curve int, key long"))
    ordered = placed.repartitionByRange("curve", "key", "id").sortWithinPartitions("curve", "key", "id")
    first = placed.filter("curve = 0")
    queries = stored(first.filter("asked").groupBy("id").agg(F.min(F.struct("vector", "row")).alias("one")).select("id", "one.*"))
    near = ordered.select("id", "vector", "asked", "row").mapInArrow(_windows(k), FOUND).dropDuplicates(["query_id", "row"])
    near = stored(near.withColumnRenamed("query_id", "asked_row")  # the windows name queries by their rows
                  .join(queries.select(F.col("id").alias("query_id"), F.col("row").alias("asked_row")), "asked_row")
                  .select("query_id", "vec_id", "row", "score"))
    limits = (best(near, k, F.asc("score")).groupBy("query_id").agg(F.max("score").alias("limit"), F.count(F.lit(1)).alias("n"))
              .select(F.col("query_id").alias("id"), F.when(F.col("n") >= k, F.col("limit")).otherwise(float("inf")).alias("limit")))
    queries = (queries.join(limits, "id", "left")
               .select("id", F.concat("vector", F.array(F.coalesce("limit", F.lit(float("inf"))))).alias("vector")))
    numbered = first.withColumn("vector", F.concat("vector", F.array(F.col("row").cast("double"))))
    blocks = packed(numbered.repartitionByRange("key", "id").sortWithinPartitions("key", "id"), 1024)
    rest = stored(blocks).crossJoin(query_blocks(stored(queries))).mapInArrow(_within_limits(k), FOUND)
    return best(near.unionAll(rest).dropDuplicates(["query_id", "row"]), k, F.asc("score"))
