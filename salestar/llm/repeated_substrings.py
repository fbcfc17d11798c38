"""Find and remove every long string of bytes that occurs more than once in a corpus.

Strings are compared by their ranks, which are 64-bit fingerprints. Ranking every byte position of a large corpus would
cost many times its size, so only chosen strings are ranked, which provably suffices. Each window of ``length`` bytes is represented by the smallest-ranked half-length string in it.
Equal windows choose equal representatives, so a window whose representative is unique is unique itself.

1. Neighbouring windows with the same representative form a *run*. Runs with a unique representative leave.
2. A run whose whole bytes occur again is repeated throughout, as in copied passages.
3. What is left are the borders of repeated passages. There each window is ranked by its full length.

Ranks are counted with map-side aggregation and stored, then looked up by a plain join on the rank, which Spark can
split when one passage fills a large part of the corpus. Texts are shuffled only for documents that a fixed-size bitmap marks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestar.llm.fingerprints import BYTE_CODES, CHUNK_BYTES, Ranges, chunks, mix, text_bytes
from salestar.llm.frames import marked_rows, stored

POSITION_BITS = 27
KEY = ["doc", "doc_check"]
CHECK_CODES = mix(BYTE_CODES)  # for a second fingerprint, where one alone would decide
RUN = "rank long, whole long, doc long, doc_check int, start int, windows int"


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Texts with a key that is the same only for rows that repeat both id and text."""
    return docs.select(F.xxhash64(doc_id, text).alias("doc"), F.hash(doc_id, text).alias("doc_check"),
                       F.coalesce(text, F.lit("")).alias("text"))


def _segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple]:
    """Blocks of bytes with the row offsets in them, their rows, and where the block starts in its first row."""
    for batch in chunks(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        if batch.num_rows > 1 or len(data) <= 2 * CHUNK_BYTES:
            yield data, offsets, batch, 0
            continue
        for start in range(0, len(data) - length + 1, CHUNK_BYTES):  # each window lies in exactly one segment
            part = data[start:start + CHUNK_BYTES + length - 1]
            yield part, np.array([0, len(part)]), batch, start


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if span < width else values


def _runs(length: int):
    """Emit the runs of windows with one representative: its rank, the rank of the whole run, and its place."""
    half, mask = length // 2, np.uint64((1 << POSITION_BITS) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, offsets, batch, base in _segments(batches, length):
            count = len(data) - length + 1
            if count < 1:
                continue
            ranges = Ranges(BYTE_CODES[data])
            ranks = ranges.sliding(half)
            order = (ranks & ~mask) | np.arange(len(ranks), dtype=np.uint64)  # equal ranks: the leftmost
            chosen = (_smallest(order, length - half + 1)[:count] & mask).astype(np.int64)
            inside = np.zeros(count, dtype=bool)
            for start, end in zip(offsets[:-1], offsets[1:]):
                inside[start:max(start, end - length + 1)] = True
            begins = np.ones(count, dtype=bool)
            begins[1:] = (chosen[1:] != chosen[:-1]) | (inside[1:] != inside[:-1])
            edges = np.flatnonzero(begins)
            ends = np.append(edges[1:], count)
            kept = inside[edges]
            edges, ends = edges[kept], ends[kept]
            picked = chosen[edges]
            whole = ranges.of(edges, ends + length - 1) + (picked - edges).astype(np.uint64)
            rows = np.searchsorted(offsets, edges, side="right") - 1
            yield pa.RecordBatch.from_arrays([
                pa.array(ranks[picked].view(np.int64)), pa.array(whole.view(np.int64)),
                *[batch.column(name).take(pa.array(rows)) for name in KEY],
                pa.array((edges - offsets[rows] + base).astype(np.int32)),
                pa.array((ends - edges).astype(np.int32))], ["rank", "whole", *KEY, "start", "windows"])

    return run


def _windows(length: int):
    """Emit every window of the listed runs, ranked by its full length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                data, _ = text_bytes(one.column("text"))
                spans = one.column("spans")[0].values
                first, windows, weight = (spans.field(n).to_numpy() for n in range(3))
                at = np.repeat(first - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
                low = int(at.min())
                ranges = Ranges(BYTE_CODES[data[low:int(at.max()) + length]])
                ranks = ranges.of(at - low, at - low + length)
                checks = Ranges(CHECK_CODES[data[low:int(at.max()) + length]]).of(at - low, at - low + length)
                repeated = [pa.array(np.full(len(at), one.column(name)[0].as_py())).cast(one.column(name).type)
                            for name in KEY]
                yield pa.RecordBatch.from_arrays([
                    pa.array(ranks.view(np.int64)), pa.array(checks.astype(np.uint32).view(np.int32)), *repeated,
                    pa.array(at.astype(np.int32)), pa.array(np.repeat(weight, windows).astype(np.int32))],
                    ["rank", "rank_check", *KEY, "start", "weight"])

    return run


def repeated_windows(docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Where strings of ``length`` bytes start that occur more than once: ``doc``, ``doc_check``, ``start``, ``windows``.

    Each row stands for ``windows`` neighbouring start positions. Rows may overlap.
    """
    texts = _keyed(docs, doc_id, text).filter(F.octet_length("text") >= length)
    runs = texts.mapInArrow(_runs(length), RUN)
    counted = runs.groupBy("rank").agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    copied = F.col("low") == F.col("high")
    found = stored(runs.join(stored(counted.filter("n > 1")), "rank").select(
        *KEY, "start", "windows", F.when(~copied, F.col("rank")).alias("rank"), F.when(~copied, F.col("whole")).alias("whole")))

    mixed = found.filter("rank IS NOT NULL")
    kinds = stored(mixed.groupBy("rank", "whole").agg(  # stored, so that Spark can split the join on a frequent rank
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*KEY, "start", "windows")).alias("one")))
    spans = (kinds.select("one.*", F.least("n", F.lit(2)).cast("int").alias("weight")).groupBy(*KEY)
             .agg(F.collect_list(F.struct("start", "windows", "weight")).alias("spans")))
    spans = stored(spans)
    windows = (marked_rows(texts, spans, KEY).dropDuplicates(KEY).join(spans, KEY)
               .mapInArrow(_windows(length), "rank long, rank_check int, doc long, doc_check int, start int, weight int"))
    again = stored(windows.groupBy("rank", "rank_check").agg(F.sum("weight").alias("n")).filter("n > 1").drop("n"))
    borders = windows.filter("weight = 1").join(again, ["rank", "rank_check"]).select(*KEY, "start", F.lit(1).alias("windows"))

    whole_runs = mixed.join(kinds.filter("n > 1").select("rank", "whole"), ["rank", "whole"])
    place = [*KEY, "start", "windows"]
    return found.filter("rank IS NULL").select(place).unionAll(whole_runs.select(place)).unionAll(borders.select(place))


def _cut(length: int):
    """Emit what is left of each text without the bytes of its repeated windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            removed, spans, kept = [], [], []
            for row, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
                places = batch.column("places")[row].values
                first = places.field(0).to_numpy()
                edges = np.zeros(end - start + 1, dtype=np.int32)
                np.add.at(edges, first, 1)
                np.add.at(edges, first + places.field(1).to_numpy() + length - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                removed.append(int(gone.sum()))
                spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                kept.append(data[start:end][~gone].tobytes())
            yield pa.RecordBatch.from_arrays([
                *[batch.column(name) for name in KEY], pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                pa.array(kept, pa.binary())], [*KEY, "n_removed", "n_spans", "kept"])

    return run


def remove_repeated(docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each byte covered by a string of ``length`` UTF-8 bytes that also starts anywhere else in the corpus.

    Returns ``doc`` and ``doc_check`` (a key made from id and text), ``n_removed``, ``n_spans`` (removed runs of bytes)
    and ``kept`` (the other bytes, which may begin or end within a character), for the documents that lose any bytes
    only. Every occurrence goes, the first included, and all are found on the input as it is. A row that repeats id
    and text counts as another occurrence; one result row stands for both. NULL, empty and short texts lose nothing.
    """
    places = stored(repeated_windows(docs, length, doc_id, text).groupBy(*KEY)
                    .agg(F.collect_list(F.struct("start", "windows")).alias("places")))
    texts = marked_rows(_keyed(docs, doc_id, text), places, KEY).dropDuplicates(KEY)
    return texts.join(places, KEY).mapInArrow(
        _cut(length), "doc long, doc_check int, n_removed long, n_spans long, kept binary")


def removal_summary(docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes``, ``n_removed``, ``n_spans`` and the digest of the kept bytes."""
    whole = F.coalesce(F.col(text), F.lit(""))
    every = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("doc"),
                        F.hash(doc_id, text).alias("doc_check"), F.octet_length(whole).cast("long").alias("n_bytes"),
                        F.sha2(whole.cast("binary"), 256).alias("digest"))
    changed = remove_repeated(docs, length, doc_id, text).withColumn("kept", F.sha2("kept", 256))
    return every.join(changed, KEY, "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("kept", "digest").alias("kept_sha256"))
