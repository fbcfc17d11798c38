"""Find documents with equal texts by deterministic block naming.

White space is removed and the rest cut into blocks of a fixed size. All blocks of the corpus are sorted (by a hash, then by
their bytes), and equal ones get one integer name: the place of the first of them. Then adjacent names are paired, the pairs are sorted and named in the
same way, and so on until every document has a single name. Each step compares whole blocks or whole pairs, so two
documents share a name exactly if their texts are equal; no digest decides it.

A text is moved once, for the first sort. Frequent blocks and pairs are spread over tasks by the rows that hold them. The
number of rounds is the logarithm of the longest text in blocks, and a round only handles texts with several names left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestar.llm.frames import stored
from salestar.llm.ranks import ranked

BLOCK_BYTES = 4096
WHITE_SPACE = r"[\x20\x09-\x0D]+"
ROW = ["id", "one", "two"]


def _cut(text: Column, size: int) -> Column:
    """The text's bytes in blocks of ``size``, the last one shorter; an empty text is one empty block."""
    last = F.greatest(F.ceil(F.octet_length(text) / size).cast("int"), F.lit(1)) - 1
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(text, i * size + 1, F.lit(size)))


def _blocks(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """One row for each block, with what is needed of its document."""
    whole = F.coalesce(F.col(text), F.lit(""))
    bare = F.regexp_replace(whole, WHITE_SPACE, "").cast("binary")
    # In an array, so that the text is stripped once for all its blocks.
    cut = F.transform(F.array(bare), lambda t: F.struct(F.sha2(t, 256).alias("sha256"), _cut(t, size).alias("blocks")))[0]
    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(whole).alias("one"), F.xxhash64(F.lit(1), whole).alias("two"),
                       F.char_length(whole).cast("long").alias("chars"), cut.alias("cut"))
    return rows.select(*ROW, "chars", "cut.sha256", F.size("cut.blocks").alias("left"),
                       F.posexplode("cut.blocks").alias("place", "block"))


def identities(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each document: ``id``, ``chars``, ``sha256`` and its identity, the columns ``round`` and ``name``.

    Rows are told apart by their id and a 128-bit hash of their text; those that repeat both have one identity anyway.
    """
    blocks = _blocks(docs, doc_id, text, block_bytes).withColumns({"h1": F.xxhash64("block"), "h2": F.xxhash64(F.lit(1), "block")})
    names = ranked(blocks, ["block"], [*ROW, "place"], start="name", drop=["block", "h1", "h2"], hashes=["h1", "h2"]).drop("position")
    heads = names.filter("place = 0").select(*ROW, "chars", "sha256", "left", "name")
    named, step = heads.filter("left = 1").select("id", "chars", "sha256", F.lit(0).alias("round"), "name"), 0
    names, finished = names.filter("left > 1").select(*ROW, "left", "place", "name"), []
    while not names.isEmpty():
        step += 1
        half = F.floor(F.col("place") / 2).cast("int")
        pairs = names.groupBy(*ROW, half.alias("half")).agg(
            F.max(F.ceil(F.col("left") / 2).cast("int")).alias("left"), F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("a"),
            F.max(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("b"))  # NULL after the last of an odd number
        names = ranked(pairs.withColumnRenamed("half", "place"), ["a", "b"], [*ROW, "place"], start="name",
                       drop=["a", "b"]).drop("position")
        finished.append(names.filter("left = 1").select(*[F.col(c).alias(f"of_{c}") for c in ROW], F.lit(step).alias("round"), "name"))
        names = names.filter("left > 1")
    if finished:
        long_names = finished[0]
        for more in finished[1:]:
            long_names = long_names.unionAll(more)
        same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in ROW]
        named = named.unionAll(heads.filter("left > 1").drop("name").join(long_names, same)
                               .select("id", "chars", "sha256", "round", "name"))
    return named


def label_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Say for every document which of the documents with an equal text stays.

    Texts are equal if they are so without the characters space, tab, line feed, vertical tab, form feed and carriage
    return. The one with the most characters in its original text stays, and of these the one with the smallest id; a
    NULL id comes last. Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text without
    white space), one row for each input row. A NULL text counts as empty. Rows that repeat both id and text count in
    the size of their group, and all have the same answer. An empty table gives an empty one; other columns are not read.
    """
    named = stored(identities(docs, doc_id, text, block_bytes))
    rank = F.struct((-F.col("chars")).alias("shorter"), F.col("id").isNull().alias("unknown"), F.col("id"))
    groups = stored(named.groupBy(F.col("round").alias("of_round"), F.col("name").alias("of_name"))
                    .agg(F.min(rank).alias("first"), F.count(F.lit(1)).alias("group_size")))
    same = (F.col("round") == F.col("of_round")) & (F.col("name") == F.col("of_name"))
    return named.join(groups, same).select(F.col("id").alias("doc_id"), F.col("first.id").alias("keep_id"), "group_size",
                                           (rank == F.col("first")).alias("kept"), F.col("sha256").alias("text_sha256"))
