"""Find personal data by combining weak labellers.

Strict patterns find the certain spans. Looser patterns propose further ones, and labellers vote on every candidate:
its shape, its checksum or number ranges, a gazetteer of domains and prefixes, the words before it, and what it
touches. Expectation-maximisation estimates how reliable each labeller is from how they agree, without any labelled
text. Its posteriors are the labels from which a classifier learns to judge a span by its own text and by what
surrounds it, so that it can tell spans apart on which the labellers agree. Only the counts of vote patterns, at most a
few hundred, and a bounded sample of spans for each leave Spark.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salestar.llm.fingerprints import chunks
from salestar.llm.frames import stored

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SPOKEN_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{1,63}){1,4}", re.I)
LOCAL_PHONE = re.compile(r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
DIGIT = re.compile("[0-9]")
WORD = re.compile(r"[^\W\d_]+")
# Top-level domains, issuer digits of payment cards and common country codes.
DOMAINS = {"com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk", "it", "nl"}
ISSUERS = ("3", "4", "5", "6")
COUNTRIES = ("+1", "+33", "+34", "+39", "+44", "+49")
# Words that announce each kind of data, and words that announce other numbers.
CUES = {"email": ("mail", "contact", "write"), "ip": ("ip", "server", "host", "address"),
        "card": ("card", "visa", "credit", "payment"), "phone": ("phone", "call", "tel", "mobile", "fax", "contact")}
OTHER = ("token", "key", "version", "isbn", "order", "id", "password", "secret")
ACCEPT = 0.9
SAMPLE = 100
WORD_BINS = 32


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind number, start and end of all strict matches, by kind and start."""
    spans, done = [], 0
    at = text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL))
        host = HOST.match(text, at + 1) if start < at else None
        done = host.end() if host else at + 1
        if host:
            spans.append((0, start, done))
        at = text.find("@", done)
    if DIGIT.search(text):
        spans += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for match in CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                spans.append((2, *match.span()))
        spans += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return spans


def possible_spans(text: str, certain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Looser matches that touch no certain span."""
    lower = text.lower()
    found = [(0, *m.span()) for m in SPOKEN_EMAIL.finditer(text)] if "at]" in lower or "at)" in lower else []
    if DIGIT.search(text):
        found += [(3, *m.span()) for m in LOCAL_PHONE.finditer(text)]
    return [s for s in found if all(s[2] <= c[1] or s[1] >= c[2] for c in certain)]


def votes(text: str, kind: int, start: int, end: int, strict: bool) -> str:
    """One character a labeller: ``1`` for personal data, ``0`` against it, ``-`` for no opinion."""
    span, name = text[start:end], KINDS[kind]
    digits = "".join(DIGIT.findall(span))
    valid = {"email": len(span) <= 254, "ip": digits[:1] != "0", "card": len(digits) in (15, 16), "phone": len(set(digits)) > 2}
    listed = {"email": span.rsplit(".", 1)[-1].rstrip(")]").lower() in DOMAINS, "ip": not span.startswith(("0.", "127.", "255.")),
              "card": digits.startswith(ISSUERS), "phone": span.startswith(COUNTRIES) or span.startswith("(")}
    before = text[max(0, start - 40):start].lower()
    cue = "1" if any(w in before for w in CUES[name]) else "0" if any(w in before for w in OTHER) else "-"
    touches = text[max(0, start - 1):start].isalnum() or text[end:end + 1].isalnum()
    return f"{name}:{'1' if strict else '-'}{int(valid[name])}{int(listed[name])}{cue}{'0' if touches else '1'}"


def reliabilities(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Posterior of personal data for each pattern of votes, by expectation-maximisation over all counts."""
    names = sorted(patterns)
    counts = np.array([patterns[n] for n in names], dtype=float)
    marks = np.array([list(n.split(":")[1]) for n in names])
    for_it, against = marks == "1", marks == "0"
    posterior = np.clip((for_it.sum(1) + 1) / (for_it.sum(1) + against.sum(1) + 2), 0.01, 0.99)
    for _ in range(rounds):
        logit = np.log(((counts * posterior).sum() + 1) / ((counts * (1 - posterior)).sum() + 1))
        score = np.full(len(names), logit)
        for column in range(marks.shape[1]):
            yes, no = for_it[:, column], against[:, column]
            right = ((counts * posterior)[yes].sum() + 4) / ((counts * posterior)[yes | no].sum() + 5)
            wrong = ((counts * (1 - posterior))[yes].sum() + 1) / ((counts * (1 - posterior))[yes | no].sum() + 5)
            score += yes * np.log(right / wrong) + no * np.log((1 - right) / (1 - wrong))
        posterior = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return dict(zip(names, posterior.tolist()))


def traits(text: str, kind: int, start: int, end: int) -> list[float]:
    """What the classifier sees of a span: its kind, its make-up, and the words beside it, hashed."""
    span = text[start:end]
    digits = DIGIT.findall(span)
    letters = sum(map(str.isalpha, span))
    beside = [0.0] * (2 * WORD_BINS)
    for word in WORD.findall(text[max(0, start - 40):start])[-2:]:
        beside[zlib.crc32(word.lower().encode()) % WORD_BINS] = 1.0
    for word in WORD.findall(text[end:end + 20])[:1]:
        beside[WORD_BINS + zlib.crc32(word.lower().encode()) % WORD_BINS] = 1.0
    return [1.0, *(float(kind == k) for k in range(len(KINDS))), len(digits) / len(span), letters / len(span),
            len(set(digits)) / 10, min(len(span), 40) / 40, float(text[max(0, start - 1):start].isalnum()),
            float(text[end:end + 1].isalnum()), *beside]


def span_classifier(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, steps: int = 25) -> np.ndarray:
    """Coefficients of a logistic regression on labels between 0 and 1, by Newton's method."""
    found = np.zeros(features.shape[1])
    penalty = np.full(len(found), 1e-3)
    penalty[0] = 1e-6
    weights = weights / weights.sum()
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-features @ found))
        slope = features.T @ (weights * (guess - labels)) + penalty * found
        curvature = (features * (weights * guess * (1 - guess))[:, None]).T @ features + np.diag(penalty)
        found -= np.clip(np.linalg.solve(curvature, slope), -2, 2)
    return found


def train(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> np.ndarray | None:
    """Coefficients of the span classifier; None if the corpus has no candidate.

    The labellers' reliabilities come from all candidates. The classifier learns from at most ``sample`` different spans
    of each pattern of votes, weighted by how frequent the pattern is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            patterns, places, seen = [], [], []
            for text_ in batch.column("text").to_pylist():
                certain = certain_spans(text_ or "")
                for strict, spans in ((True, certain), (False, possible_spans(text_ or "", certain))):
                    for span in spans:
                        patterns.append(votes(text_, *span, strict))
                        seen.append(traits(text_, *span))
                        places.append(zlib.crc32(np.array(seen[-1]).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(patterns, pa.string()), pa.array(places, pa.int64()),
                                              pa.array(seen, pa.list_(pa.float64()))], ["pattern", "place", "traits"])

    found = stored(docs.select(F.col(text).alias("text")).mapInArrow(run, "pattern string, place long, traits array<double>"))
    patterns = {r["pattern"]: r["count"] for r in found.groupBy("pattern").count().collect()}  # at most 4 x 2 x 2 x 2 x 3 x 2
    if not patterns:
        return None
    posterior = reliabilities(patterns)
    order = Window.partitionBy("pattern").orderBy("place")
    taken = (found.dropDuplicates(["pattern", "place"]).withColumn("n", F.row_number().over(order))
             .filter(F.col("n") <= sample).select("pattern", "traits").collect())
    per_pattern = Counter(row.pattern for row in taken)
    return span_classifier(np.array([row.traits for row in taken]), np.array([posterior[row.pattern] for row in taken]),
                           np.array([patterns[row.pattern] / per_pattern[row.pattern] for row in taken]))


def probability(model: np.ndarray | None, text: str, span: tuple[int, int, int]) -> float:
    """How likely a span is personal data."""
    return 0.0 if model is None else float(1 / (1 + np.exp(-np.dot(traits(text, *span), model))))


def all_spans(text: str, model: np.ndarray | None) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The certain spans, and these with the accepted further ones, each by kind and start."""
    certain = certain_spans(text)
    more = [s for s in possible_spans(text, certain) if probability(model, text, s) >= ACCEPT]
    return certain, sorted(certain + more) if more else certain


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find(docs: DataFrame, model: np.ndarray | None, text: str = "text") -> DataFrame:
    """Replace ``text`` by its spans ``certain`` and ``spans``, written ``kind:start:end`` in characters.

    NULL and empty texts have none. Spans of one kind never overlap; those of different kinds may.
    """
    kept = [f for f in docs.schema.fields if f.name not in (text, "certain", "spans")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            pairs = [all_spans(t or "", model) for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in kept], pa.array([written(a) for a, _ in pairs]), pa.array([written(b) for _, b in pairs])],
                [*[f.name for f in kept], "certain", "spans"])

    schema = T.StructType([*kept, T.StructField("certain", T.StringType()), T.StructField("spans", T.StringType())])
    return docs.select(*[f.name for f in kept], text).mapInArrow(run, schema)


def masked(text: str | None, model: np.ndarray | None) -> str | None:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    if not text:
        return text
    parts, done = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in all_spans(text, model)[1]):
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind].upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask(docs: DataFrame, model: np.ndarray | None, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with personal data in ``text`` masked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            clean = pa.array([masked(t, model) for t in batch.column(text).to_pylist()], pa.string())
            yield batch.set_column(batch.schema.get_field_index(text), text, clean)

    return docs.mapInArrow(run, docs.schema)
