"""Score the quality of documents from their passages by attention-based multiple-instance learning.

A document is a bag of passages, and only the document has a label. Every passage is encoded; a gated attention layer
learns which passages decide the label, and the document is scored on their weighted representation. The model is
small, trained on a bounded sample of labelled documents, and applied to whole texts in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salestar.llm.fingerprints import Words, chunks, mix, text_bytes

PASSAGE_WORDS = 64
SAMPLE = 6_000
FEATURES = 14
HIDDEN = 12
PUNCTUATION = np.frombuffer(b".,;:!?'\"()-", dtype=np.uint8)
STOPS = np.frombuffer(b".!?", dtype=np.uint8)


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage of ``PASSAGE_WORDS`` words, and its row. Texts without words have one of zeros."""
    words = Words(data, offsets)
    rows, count = words.rows, len(offsets) - 1
    empty = np.flatnonzero(np.bincount(rows, minlength=count) == 0)
    if not len(rows):
        return np.zeros((count, FEATURES)), np.arange(count)
    start = np.searchsorted(rows, rows)
    first = np.flatnonzero((np.arange(len(rows)) - start) % PASSAGE_WORDS == 0)
    ends = np.append(first[1:], len(rows))
    number = ends - first
    letter = (data | 32 >= 97) & (data | 32 <= 122) | (data >= 128)
    digit = (data >= 48) & (data <= 57)
    marks = np.isin(data, PUNCTUATION)
    low, high = words.starts[first], words.ends[ends - 1]

    def share(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask)])
        return (sums[high] - sums[low]) / (high - low)

    def rate(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask.astype(np.float64), first) / number

    length = words.ends - words.starts
    letters = np.concatenate([[0], np.cumsum(letter)])
    same = np.zeros(len(rows), dtype=bool)
    same[1:] = (words.codes[1:] == words.codes[:-1]) & (rows[1:] == rows[:-1])
    pairs = mix(words.codes + np.roll(words.codes, -1) * np.uint64(3) + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, inverse, often = np.unique(pairs, return_inverse=True, return_counts=True)
    features = np.stack([
        share((data >= 65) & (data <= 90)), share(marks), share((data > 32) & ~letter & ~digit & ~marks), share(digit),
        share(data == 33), share(data == 10), rate(length / 10), rate(length <= 3), rate(length >= 12), rate(same),
        rate(often[inverse] > 1), rate(letters[words.ends] == letters[words.starts]),
        rate(np.isin(data[words.ends - 1], STOPS)), number / PASSAGE_WORDS], axis=1)
    return np.concatenate([features, np.zeros((len(empty), FEATURES))]), np.concatenate([rows[first], empty])


class Attention:
    """Gated attention over encoded passages, then a logistic score of their weighted mean."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, seed: int = 0):
        random = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        size = lambda a, b: random.normal(size=(a, b)) / np.sqrt(a)
        self.weights = [size(FEATURES, HIDDEN), np.zeros(HIDDEN), size(HIDDEN, HIDDEN), size(HIDDEN, HIDDEN),
                        size(HIDDEN, 1)[:, 0], size(HIDDEN, 1)[:, 0], np.zeros(1)]

    def _forward(self, features: np.ndarray, bags: np.ndarray, count: int) -> tuple:
        encode, bias, value, gate, attend, score, offset = self.weights
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ encode + bias)
        v, g = np.tanh(h @ value), 1 / (1 + np.exp(-h @ gate))
        e = np.exp(np.clip((v * g) @ attend, -30, 30))
        a = e / np.bincount(bags, e, minlength=count)[bags]
        s = h @ score
        logit = np.bincount(bags, a * s, minlength=count) + offset[0]
        return x, h, v, g, a, s, logit

    def score(self, features: np.ndarray, bags: np.ndarray, count: int) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._forward(features, bags, count)[-1], -30, 30)))

    def fit(self, features: np.ndarray, bags: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 0.02) -> None:
        """Minimise the log loss of the documents with Adam."""
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            _, _, value, gate, attend, score, offset = self.weights
            x, h, v, g, a, s, logit = self._forward(features, bags, len(labels))
            error = ((1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels) / len(labels))
            own = error[bags]
            d_e = own * a * (s - (logit - offset[0])[bags])
            d_v, d_g = d_e[:, None] * attend * g * (1 - v * v), d_e[:, None] * attend * v * g * (1 - g)
            d_h = ((own * a)[:, None] * score + d_v @ value.T + d_g @ gate.T) * (1 - h * h)
            slopes = [x.T @ d_h, d_h.sum(0), h.T @ d_v, h.T @ d_g, (v * g).T @ d_e, h.T @ (own * a), np.array([error.sum()])]
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope * slope
                self.weights[i] = self.weights[i] - rate * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-9)


def train(labelled: DataFrame, text: str = "text", label: str = "label", sample: int = SAMPLE) -> Attention:
    """Fit a model on at most ``sample`` rows with a label 0 or 1, those whose texts have the lowest hashes.

    Only the features of their passages reach the driver. Without labels every document scores one half.
    """
    rows = labelled.filter(F.col(label).isin(0, 1)).select(F.coalesce(text, F.lit("")).alias("text"), F.col(label).cast("double").alias("label"))
    share = min(1.0, 0.9 * sample / max(1, rows.count()))
    chosen = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000) + 1).limit(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            features, bags = passages(*text_bytes(batch.column("text")))
            order = np.argsort(bags, kind="stable")
            ends = np.cumsum(np.bincount(bags, minlength=batch.num_rows))
            blocks = np.split(features[order].astype(np.float32), ends[:-1])
            yield pa.RecordBatch.from_arrays([pa.array([b.tobytes() for b in blocks], pa.binary()), batch.column("label")], ["bag", "label"])

    bags = chosen.mapInArrow(run, "bag binary, label double").toPandas()
    if bags.empty:
        model = Attention(np.zeros(FEATURES), np.ones(FEATURES))
        model.weights = [np.zeros_like(w) for w in model.weights]
        return model
    blocks = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in bags["bag"]]
    features = np.concatenate(blocks).astype(np.float64)
    model = Attention(features.mean(0), features.std(0) + 1e-3)
    model.fit(features, np.repeat(np.arange(len(blocks)), [len(b) for b in blocks]), bags["label"].to_numpy())
    return model


def score(docs: DataFrame, model: Attention, text: str = "text", into: str = "score") -> DataFrame:
    """Add the score of each whole text, from 0 to 1, as double column ``into``. NULL counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            features, bags = passages(*text_bytes(batch.column(text)))
            scores = pa.array(model.score(features, bags, batch.num_rows))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, into])

    source = docs.drop(into)
    return source.mapInArrow(run, T.StructType([*source.schema.fields, T.StructField(into, T.DoubleType())]))
