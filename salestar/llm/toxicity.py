"""Score the toxicity of texts with gradient-boosted trees over a few dense features.

The features are densities of insulting words, how close they stand to words for the reader, and the rates of capitals,
punctuation and obfuscated spelling. The lexicon is a short list of insults, and words (or their first letters) that
labelled documents use almost only when toxic. One half of a bounded training sample teaches the lexicon, the other the
trees; scores are then calibrated by isotonic regression on documents that taught neither.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salestar.llm.fingerprints import BYTE_CODES, Ranges, Words, chunks, lower_bytes, text_bytes
from salestar.llm.frames import stored

SAMPLE = 20_000
STEM = 5
NEAR_WORDS = 8
LEAST_DOCUMENTS = 6
LEAST_SHARE = 0.9
# Insults and words that address the reader, in English, German, French and Spanish.
INSULTS = ("idiot", "moron", "stupid", "loser", "pathetic", "worthless", "scum", "trash", "disgusting", "clown", "dumb",
           "jerk", "fool", "dummkopf", "arschloch", "blöd", "connard", "crétin", "débile", "imbécil", "estúpido", "gilipollas")
READER = ("you", "your", "yours", "du", "dich", "dein", "ihr", "tu", "te", "toi", "vous", "tú", "ti", "usted")
NAMES = ("insults", "learned words", "learned stems", "most in a window", "near the reader", "any", "capitals", "marks",
         "exclamations", "obfuscated", "log words")


def _codes(words: tuple[str, ...]) -> np.ndarray:
    data, offsets = text_bytes(pa.array(words))
    return np.sort(Ranges(BYTE_CODES[data]).of(offsets[:-1], offsets[1:]))


def _listed(codes: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """Which codes a sorted lexicon has."""
    if not len(lexicon):
        return np.zeros(len(codes), dtype=bool)
    return lexicon[np.minimum(np.searchsorted(lexicon, codes), len(lexicon) - 1)] == codes


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """Runs of letters and digits in lower case, and the codes of the whole words and of their first bytes."""
    low = lower_bytes(data)
    letter = (low >= 97) & (low <= 122) | (data >= 128) | (data >= 48) & (data <= 57)
    words = Words(low, offsets, letter)
    stems = Ranges(BYTE_CODES[low]).of(words.starts, np.minimum(words.starts + STEM, words.ends))
    return words, words.codes, stems


def features(data: np.ndarray, offsets: np.ndarray, lexicon: np.ndarray, stems: np.ndarray) -> np.ndarray:
    """One row of the features in ``NAMES`` for each text; a text without words has zeros."""
    count, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    words, codes, starts = _words(data, offsets)
    per_row = lambda mask: np.bincount(words.rows[mask], minlength=count)
    total = np.maximum(np.bincount(words.rows, minlength=count), 1)
    insult, learned, stem = _listed(codes, _codes(INSULTS)), _listed(codes, lexicon), _listed(starts, stems)
    rude = insult | learned | stem
    sums = np.concatenate([[0], np.cumsum(rude)])
    place = np.arange(len(codes))
    around = sums[np.minimum(place + NEAR_WORDS, len(codes))] - sums[np.maximum(place - NEAR_WORDS, 0)]
    densest = np.zeros(count)
    np.maximum.at(densest, words.rows[rude], around[rude])
    reader = np.concatenate([[0], np.cumsum(_listed(codes, _codes(READER)))])
    near = rude & (reader[np.minimum(place + NEAR_WORDS, len(codes))] > reader[np.maximum(place - NEAR_WORDS, 0)])
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    inner = digits[words.ends] - digits[words.starts]
    hidden = (inner > 0) & (inner < words.ends - words.starts)

    def share(mask: np.ndarray) -> np.ndarray:
        marks = np.concatenate([[0], np.cumsum(mask)])
        return (marks[offsets[1:]] - marks[offsets[:-1]]) / size

    marks = (data > 32) & (data < 48) | (data > 57) & (data < 65) | (data > 90) & (data < 97)
    return np.stack([per_row(insult) / total, per_row(learned) / total, per_row(stem) / total, densest, per_row(near) / total,
                     np.minimum(per_row(rude), 20), share((data >= 65) & (data <= 90)), share(marks), share(data == 33),
                     per_row(hidden) / total, np.log(total)], axis=1)


def learn_lexicon(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the words and stems that toxic documents use, and others hardly do. ``labelled``: ``text``, ``label``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            words, codes, stems = _words(*text_bytes(batch.column("text")))
            label = batch.column("label").to_numpy()
            for stem, values in ((False, codes), (True, stems)):
                pairs = np.unique(np.stack([words.rows.astype(np.uint64), values], axis=1), axis=0) if len(values) else np.zeros((0, 2), np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), stem)), pa.array(pairs[:, 1].astype(np.uint64).view(np.int64)),
                                                  pa.array(label[pairs[:, 0].astype(np.int64)])], ["stem", "code", "label"])

    counted = (labelled.mapInArrow(run, "stem boolean, code long, label double").groupBy("stem", "code")
               .agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n"))
               .filter((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") >= LEAST_SHARE * F.col("n"))))
    found = counted.select("stem", "code").toPandas()  # bounded by the sample
    pick = lambda stem: np.sort(found["code"][found["stem"] == stem].to_numpy(dtype=np.int64).view(np.uint64))
    return pick(False), pick(True)


def describe(docs: DataFrame, lexicon: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Replace ``text`` by the array ``described`` of its features."""
    kept = [f for f in docs.schema.fields if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            found = features(*text_bytes(batch.column("text")), *lexicon)
            column = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), len(NAMES)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], column], [*[f.name for f in kept], "described"])

    return docs.mapInArrow(run, T.StructType([*kept, T.StructField("described", T.ArrayType(T.DoubleType()))]))


class ToxicityModel:
    """A lexicon, boosted trees and their calibration."""

    def __init__(self, labelled: DataFrame, text: str = "text", label: str = "label", sample: int = SAMPLE):
        """Train on at most ``sample`` rows with a label 0 or 1. With one class only, every score is that class's."""
        rows = labelled.filter(F.col(label).isin(0, 1)).select(F.coalesce(text, F.lit("")).alias("text"), F.col(label).cast("double").alias("label"))
        total = max(1, rows.count())
        part = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
        rows = stored(rows.filter(part < int(min(1.0, 0.9 * sample / total) * 1_000_000) + 1).limit(sample)
                      .withColumn("part", F.pmod(F.hash("text"), F.lit(5))))
        self.lexicon = learn_lexicon(rows.filter("part < 2").select("text", "label"))
        described = stored(describe(rows.filter("part >= 2"), self.lexicon)).withColumn("features", array_to_vector("described"))
        self.trees = self.calibration = None
        classes = {r["label"] for r in described.select("label").distinct().collect()}
        self.constant = classes.pop() if len(classes) == 1 else 0.0
        if classes:
            self.trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=0).fit(described.filter("part < 4"))
            checked = self._raw(described.filter("part = 4"))
            if checked.select("label").distinct().count() == 2:
                self.calibration = IsotonicRegression(featuresCol="raw").fit(checked)

    def _raw(self, described: DataFrame) -> DataFrame:
        return self.trees.transform(described).withColumn("raw", vector_to_array("probability")[1]).drop("prediction")

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Replace ``text`` by ``score``, from 0 to 1, for each whole text. NULL counts as empty."""
        keep = [c for c in docs.columns if c not in (text, "score")]
        if self.trees is None:
            return docs.select(*keep, F.lit(self.constant).alias("score"))
        names = {c: f"c{n}" for n, c in enumerate(keep)}
        described = describe(docs.select(*[docs[c].alias(n) for c, n in names.items()], F.col(text).alias("text")), self.lexicon)
        scored = self._raw(described.withColumn("features", array_to_vector("described")))
        if self.calibration is not None:
            scored = self.calibration.transform(scored).withColumn("raw", (F.col("prediction") * 99 + F.col("raw")) / 100)
        return scored.select(*[F.col(n).alias(c) for c, n in names.items()], F.col("raw").alias("score"))
