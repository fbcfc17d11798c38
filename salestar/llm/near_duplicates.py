"""Group near-duplicate documents with ProbMinHash signatures.

A document is a set of word shingles. Every shingle is the source of random arrivals, seeded by its own fingerprint, at
a rate equal to its weight; each arrival falls on one component of the signature, which keeps the shingle that arrives
first. A shingle weighs the same however often it occurs, because candidates are compared as plain sets. Two signatures agree in a component with the probability Jaccard similarity of the
documents. Arrivals are only drawn until every component is filled, so long documents cost little more than short ones.

Bands of components give candidates, and candidates are compared exactly. Within a bucket every document is compared
with one pivot, the most connected of them, which settles groups of copies however large. Buckets that still hold documents
of several groups are compared in blocks, and only links that join two groups become rows. There the documents outside the
largest group go to every block and those inside it to few, so a few strangers among many copies cost little. Equal texts
count once throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestar.llm.components import components
from salestar.llm.fingerprints import Words, chunks, mix, text_bytes
from salestar.llm.frames import fresh, marked, marked_rows, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 30
BAND_SIZE = 6
BLOCK = 1000
BLOCK_SHINGLES = 4_000_000
SKETCH_SLACK = 0.15  # five standard errors of a similarity estimated from a sketch
ITEM = "struct<high:bigint,low:int>"


def distinct(codes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes of each row, and their rows."""
    first = np.unique(mix(codes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    return codes[first], rows[first]


def signatures(codes: np.ndarray, rows: np.ndarray, weights: np.ndarray, count: int, size: int) -> np.ndarray:
    """ProbMinHash signatures of ``count`` rows; a row without codes keeps zeros."""
    signature = np.zeros((count, size), dtype=np.uint64)
    total = np.bincount(rows, weights, minlength=count)
    open_rows = total > 0
    spread = np.log(size) + 3  # by then all components are filled, nineteen times in twenty
    while open_rows.any():
        limit = np.where(open_rows, size * spread / np.maximum(total, 1e-300), 0.0)
        active = np.flatnonzero(open_rows[rows])
        at, step, arrivals = np.zeros(len(active)), np.uint64(0), []
        while len(active):
            step += np.uint64(1)
            noise = mix(codes[active] ^ mix(np.full(1, step, dtype=np.uint64)))
            at = at - np.log((noise >> np.uint64(11)).astype(np.float64) * 2.0 ** -53 + 2.0 ** -54) / weights[active]
            soon = at < limit[rows[active]]  # later arrivals of this shingle cannot matter
            active, at = active[soon], at[soon]
            arrivals.append((active, at, (mix(noise[soon]) % np.uint64(size)).astype(np.int64)))
        source, time, component = (np.concatenate(x) for x in zip(*arrivals))
        order = np.argsort(-time)  # the earliest is written last
        source, component = source[order], component[order]
        filled = np.zeros((count, size), dtype=bool)
        signature[rows[source], component] = codes[source]
        filled[rows[source], component] = True
        open_rows &= ~filled.all(axis=1)
        spread *= 2
    return signature


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        codes, rows = distinct(*Words(data, offsets).shingles(SHINGLE_WORDS))
        size = BANDS * BAND_SIZE
        signature = signatures(codes, rows, np.ones(len(codes)), batch.num_rows, size).reshape(-1, BANDS, BAND_SIZE)
        bucket = np.arange(BANDS, dtype=np.uint64) + np.zeros((batch.num_rows, 1), dtype=np.uint64)
        for part in range(BAND_SIZE):
            bucket = mix(bucket * np.uint64(31) + signature[:, :, part])
        full = np.flatnonzero(np.bincount(rows, minlength=batch.num_rows))
        sketch = (signature.reshape(-1, size) & np.uint64(255)).astype(np.uint8)
        buckets = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1) * BANDS, pa.int32()),
                                           pa.array(bucket[full].ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(full)), buckets,
                                          pa.array([sketch[row].tobytes() for row in full], pa.binary()),
                                          pa.array(np.bincount(rows)[full])], ["item", "buckets", "sketch", "size"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The set of shingles of each text, as sorted 32-bit codes in one binary value."""
    for batch in chunks(batches, "text"):
        codes, rows = Words(*text_bytes(batch.column("text"))).shingles(SHINGLE_WORDS)
        keys = np.unique(rows.astype(np.uint64) << np.uint64(32) | codes >> np.uint64(32))
        ends = np.searchsorted(keys >> np.uint64(32), np.arange(1, batch.num_rows), side="left")
        sets = np.split(keys.astype(np.uint32), ends)
        yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array([x.tobytes() for x in sets], pa.binary())],
                                         ["item", "shingles"])


def _alike(left: np.ndarray, right: np.ndarray, shared: np.ndarray, least: float) -> np.ndarray:
    """Whether sets of these sizes that share so many members have at least this Jaccard similarity."""
    return shared >= least * (left + right - shared)


def _similar(least: float):
    """Keep the pairs ``a``, ``b`` whose sets of shingles have at least this Jaccard similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for one, other in zip(batch.column("shingles"), batch.column("others")):
                left, right = (np.frombuffer(x.as_buffer(), np.uint32) for x in (one, other))
                kept.append(_alike(len(left), len(right), len(np.intersect1d(left, right, assume_unique=True)), least))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return run


def _links_within(least: float):
    """Links between the groups that meet in one block of a bucket.

    Documents of different groups are compared by their sketches, then by their sets of shingles. A link joins two
    groups, which are not compared any further, so a block gives fewer links than it has documents. Each pair is
    compared once in all, in the first bucket that both share.
    """

    def run(table: pa.Table) -> pa.Table:
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(table.num_rows, -1)
        buckets = table.column("buckets").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        bucket, own, other = table.column("bucket")[0].as_py(), table.column("own").to_numpy(), table.column("with").to_numpy()
        across = (own != other).any()  # two blocks meet; pairs within either have a task of their own
        sets = [np.frombuffer(x, np.uint32) for x in table.column("shingles").to_pylist()]
        sizes = np.array([len(x) for x in sets])
        codes, places = np.unique(np.concatenate(sets), return_inverse=True)
        sets = np.split(places, np.cumsum(sizes)[:-1])
        groups = np.unique(table.column("component").to_numpy(), return_inverse=True)[1]
        member, fresh_rows = np.zeros(len(codes), dtype=bool), np.ones(table.num_rows, dtype=bool)
        links = []
        for row in np.flatnonzero(groups != np.argmax(np.bincount(groups))):
            fresh_rows[row] = False
            near = np.flatnonzero(fresh_rows & (groups != groups[row]) & (not across or own != own[row]))
            near = near[(sketches[near] == sketches[row]).mean(axis=1) >= least - SKETCH_SLACK]
            near = near[buckets[row][(buckets[near] == buckets[row]).argmax(axis=1)] == bucket]
            member[sets[row]] = True
            shared = np.array([np.count_nonzero(member[sets[x]]) for x in near], dtype=np.int64)
            member[sets[row]] = False
            for x in near[_alike(sizes[near], sizes[row], shared, least)]:
                if groups[x] != groups[row]:
                    links.append((row, x))
                    groups[groups == groups[x]] = groups[row]
        items = table.column("item").combine_chunks()
        left, right = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": items.take(pa.array(left)), "b": items.take(pa.array(right))})

    return run


def meeting_places(grouped: DataFrame) -> DataFrame:
    """Deal the documents of each bucket with several groups out to blocks: one row for each block that a document meets.

    A document has its ``own`` block and meets those in ``with``. Documents outside the bucket's largest group meet all
    blocks. Those inside it only meet the blocks of the others, never each other.
    """
    parts = grouped.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("shingles"))
    buckets = parts.groupBy("bucket").agg(F.max(F.struct("n", "shingles", "component")).alias("top"), F.count(F.lit(1)).alias("groups"),
                                          F.sum("n").alias("n"), F.sum("shingles").alias("shingles")).filter("groups > 1")

    def blocks(n: Column, shingles: Column) -> Column:
        return F.ceil(F.greatest(n / BLOCK, shingles / BLOCK_SHINGLES)).cast("int")

    outside = blocks(F.col("n") - F.col("top.n"), F.col("shingles") - F.col("top.shingles")).alias("outside")
    buckets = stored(buckets.select("bucket", F.col("top.component").alias("largest"), outside,
                                    blocks(F.col("top.n"), F.col("top.shingles")).alias("inside")))
    largest, place = F.col("component") == F.col("largest"), F.hash("item")
    own = F.when(largest, F.col("outside") + F.pmod(place, F.col("inside"))).otherwise(F.pmod(place, F.col("outside")))
    met = F.when(largest, F.col("outside")).otherwise(F.col("outside") + F.col("inside"))
    return grouped.join(buckets, "bucket").select("bucket", "item", "component", own.alias("own"),
                                                  F.explode(F.sequence(F.lit(0), met - 1)).alias("with"))


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, text: str = "text") -> DataFrame:
    """``item`` and ``component`` for every distinct text that is linked to another one.

    ``item_of`` gives the item of a text. Texts are linked if the Jaccard similarity of their sets of five-word shingles,
    in lower case, is at least ``similarity``; shorter texts are one shingle.
    """
    texts = docs.filter(F.length(text) > 0).select(item_of(text).alias("item"), F.lower(text).alias("text"))
    signed = stored(texts.mapInArrow(_buckets, f"item {ITEM}, buckets array<long>, sketch binary, size long").dropDuplicates(["item"]))
    entries = signed.select("item", "size", F.explode("buckets").alias("bucket"))
    sizes = stored(entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    shared = stored(entries.join(sizes, "bucket"))
    degree = stored(shared.groupBy("item").agg(F.sum("n").alias("degree")))
    sets = stored(marked_rows(texts, degree, ["item"]).mapInArrow(_shingle_sets, f"item {ITEM}, shingles binary").dropDuplicates(["item"]))

    pivots = stored(shared.join(degree, "item").groupBy("bucket").agg(F.max(F.struct("degree", "item")).alias("top"))
                    .select("bucket", F.col("top.item").alias("pivot")))
    tried = (shared.join(pivots, "bucket").filter("item != pivot")
             .select(F.greatest("item", "pivot").alias("a"), F.least("item", "pivot").alias("b")).distinct())
    links = stored(tried.join(sets.withColumnRenamed("item", "a"), "a")
                   .join(sets.select(F.col("item").alias("b"), F.col("shingles").alias("others")), "b")
                   .select("a", "b", "shingles", "others").mapInArrow(_similar(similarity), f"a {ITEM}, b {ITEM}"))
    groups = stored(components(links))
    grouped = stored(shared.join(groups, "item", "left")
                     .withColumn("component", F.xxhash64(F.coalesce("component", "item"))))
    blocked = (meeting_places(grouped).join(signed.select("item", "sketch", "buckets"), "item").join(sets, "item")
               .groupBy("bucket", F.least("own", "with").alias("one"), F.greatest("own", "with").alias("two")))
    return components(links.unionAll(blocked.applyInArrow(_links_within(similarity), f"a {ITEM}, b {ITEM}")))


def item_of(text: str) -> Column:
    """The key of a text: equal for equal texts in lower case."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    return F.struct(F.xxhash64(lower).alias("high"), F.hash(lower).alias("low"))


def label_classes(docs: DataFrame, similarity: float = SIMILARITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id as ``doc_id``, its ``item``, and ``class_id``, the smallest id in its class.

    ``component`` tells classes apart whose smallest ids are equal, as where one id stands for several texts. Equal texts (ignoring case) are one class, near-duplicates join classes, and links chain. NULL and empty texts are
    copies of each other.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), item_of(text).alias("item"))
    grouped = (rows.join(stored(duplicate_classes(docs, similarity, text)), "item", "left")
               .select("doc_id", "item", F.coalesce("component", "item").alias("component")))
    grouped = stored(grouped)
    firsts = stored(grouped.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size")))
    return grouped.join(firsts, "component").select("doc_id", "item", "component", "class_id", "class_size")


def keep_first(docs: DataFrame, similarity: float = SIMILARITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each class one row with its smallest id stays."""
    item, of_item, first, stays, mark = (fresh(docs, name) for name in ("item", "of_item", "first", "stays", "mark"))
    grouped = stored(label_classes(docs, similarity, doc_id, text).filter("class_size > 1"))
    chosen = (grouped.filter(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy("component")
              .agg(F.min("item").alias("item"), F.min("class_id").alias(first)).select("item", first, F.lit(True).alias(stays)))
    fate = stored(grouped.select("item").distinct().join(chosen, "item", "left")
                  .select(F.col("item").alias(of_item), first, F.coalesce(stays, F.lit(False)).alias(stays)))
    rows = docs.withColumn(item, item_of(text))
    flagged = marked(rows, fate.select(F.col(of_item).alias(item)), [item], mark)
    judged = flagged.filter(mark).join(fate, F.col(item) == F.col(of_item), "left")
    alone = judged.filter(F.col(stays).isNull())
    kept = judged.filter(F.col(stays) & F.col(doc_id).eqNullSafe(F.col(first))).dropDuplicates([item])
    return (flagged.filter(~F.col(mark)).select(*docs.columns).unionAll(alone.select(*docs.columns))
            .unionAll(kept.select(*docs.columns)))
