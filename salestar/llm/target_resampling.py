"""Draw the documents that look most like a target collection, by importance resampling.

The features of a text are its runs of words, and each feature falls in one of a fixed number of buckets by its CRC-32. The
buckets of the whole corpus and of the target are counted, and a document weighs the sum of its buckets' log ratios. Random
noise of the Gumbel distribution turns the highest scores into a sample that is drawn in proportion to these weights.

Checksums are computed for many features at once: the distinct ones of a batch are put, by length, into two-dimensional byte
arrays, and each column of bytes updates the checksums of all of them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestar.llm.fingerprints import chunks, text_bytes
from salestar.llm.frames import stored
from salestar.llm.ranks import ranked

BUCKETS = 10_000
LONG_FEATURE = 256  # bytes; a longer feature is rare, so its length has no column to share
SCALE = 1000

BYTES = np.arange(256)
LOWER = np.where((BYTES >= ord("A")) & (BYTES <= ord("Z")), BYTES + 32, BYTES).astype(np.uint8)
IN_WORD = ((BYTES >= ord("0")) & (BYTES <= ord("9"))) | ((BYTES >= ord("a")) & (BYTES <= ord("z"))) | (BYTES >= 128)


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC_TABLE = _crc_table()


def checksums(values: pa.Array) -> np.ndarray:
    """The CRC-32 of every value of a binary column."""
    data, offsets = text_bytes(values)
    lengths = np.diff(offsets)
    out = np.zeros(len(values), dtype=np.uint32)
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        length = int(lengths[group[0]]) if len(group) else 0
        if length > LONG_FEATURE:
            out[group] = [zlib.crc32(data[offsets[i]:offsets[i + 1]]) for i in group]
        elif length:
            columns = data[offsets[group] + np.arange(length)[:, None]]
            crc = np.full(len(group), 0xFFFFFFFF, dtype=np.uint32)
            for column in columns:
                crc = CRC_TABLE[(crc ^ column) & 255] ^ crc >> 8
            out[group] = ~crc
    return out


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Stretches of ``data``, which may overlap, as a binary column."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    taken = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(taken)])


def feature_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature and the row it is in, and the number of words of every row.

    Only the letters A to Z are lower-cased. A word is a run of digits, these letters and characters beyond ASCII.
    """
    data, offsets = text_bytes(pc.binary_join_element_wise(pc.fill_null(texts, ""), "", " "))  # a space ends each text
    data = LOWER[data]
    edges = np.flatnonzero(np.diff(IN_WORD[data].astype(np.int8), prepend=0))
    starts, ends = edges[::2], edges[1::2]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    data[ends] = 32
    inside = IN_WORD[data]
    inside[ends] = True
    words = data[inside]  # one space after each word
    word_ends = np.cumsum(ends - starts + 1) - 1
    word_starts = word_ends - (ends - starts)
    found, where = [], []
    for run in range(1, longest + 1):
        last = np.arange(run - 1, len(rows))
        last = last[rows[last] == rows[last - run + 1]]
        first = last - run + 1
        distinct = _slices(words, word_starts[first], word_ends[last]).dictionary_encode()
        found.append((checksums(distinct.dictionary) % np.uint32(buckets))[distinct.indices.to_numpy()])
        where.append(rows[first])
    return np.concatenate(found).astype(np.int64), np.concatenate(where), np.bincount(rows, minlength=len(texts))


def bucket_counts(texts: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of the whole table fall in each bucket. Every task sends one row for each bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in chunks(batches, "text"):
            total += np.bincount(feature_buckets(batch.column("text"), longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "features"])

    counted = texts.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, features long")
    out = np.zeros(buckets)
    for bucket, features in counted.groupBy("bucket").agg(F.sum("features")).collect():
        out[bucket] = features
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature in each bucket adds to a document's weight: a smoothed log ratio in thousandths, rounded down."""
    all_corpus, all_target = float(corpus.sum()) + len(corpus), float(target.sum()) + len(target)
    return np.array([math.floor(SCALE * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def _weigher(gains: np.ndarray, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            buckets, rows, words = feature_buckets(batch.column("text"), longest, len(gains))
            weight = np.bincount(rows, gains[buckets], minlength=batch.num_rows).astype(np.int64)
            features = np.bincount(rows, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words), pa.array(features), pa.array(weight)],
                                             ["doc_id", "words", "n_features", "weight"])

    return run


def gumbel_noise(key: Column, seed: int) -> Column:
    """Noise in thousandths, rounded down, that depends on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = BUCKETS,
             least_words: int = 20, seed: int = 2024, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document by its likeness to ``target`` and rank the ``percent`` of them that are drawn.

    Features are all runs of 1 to ``longest`` words. Only documents with ``least_words`` words can be drawn, and the share
    is that of these. Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, from 1 and NULL if not drawn,
    one row for each input row; equal scores go to the smaller id. A text without words, such as NULL, weighs 0. A NULL id
    has no noise, thus no score, and is never drawn. Repeated rows are drawn together as far as the share allows. An empty
    table gives an empty one, and an empty target still ranks by rarity. Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))
    kind = docs.schema[doc_id].dataType.simpleString()
    weighed = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        _weigher(gains, longest), f"doc_id {kind}, words long, n_features long, weight long")
    score = F.col("weight") + gumbel_noise(F.col("doc_id"), seed)
    scored = stored(weighed.withColumn("score", score).select(
        "doc_id", "n_features", "weight", "score", (-F.col("score")).alias("order"),
        F.coalesce((F.col("words") < least_words) | F.col("score").isNull(), F.lit(True)).alias("unfit")))
    drawn = scored.filter("NOT unfit").count() * percent // 100
    placed = ranked(scored, ["unfit", "order", "doc_id"])
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("position") < drawn, F.col("position") + 1).alias("rank"))
