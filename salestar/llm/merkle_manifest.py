"""A Merkle manifest of a dataset: digests that prove every row against one root.

The rows of each source are the leaves of a tree in which every ``ARITY`` consecutive nodes become their digest; the roots
of the sources are the leaves of one more tree. A tree is cut into aligned blocks of a fixed height. The roots of the
blocks are the leaves of the next layer of blocks, and so on, so no task ever holds more than one block of a large source.

Within a block the nodes lie in the van Emde Boas order: the upper half of the levels comes first, then each subtree below
it, every part ordered in the same way. A path from a leaf to the root therefore touches few stretches of memory, whatever
the size of a cache line or page. ``address`` finds a node by arithmetic, when a block is built and when siblings are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestar.llm.frames import small_side, stored
from salestar.llm.ranks import ranked

ARITY = 3
HEIGHT = 6
DIGEST_BYTES = 32
BLOCKS_AT_ONCE = 16
OWN = "*"  # stands for the node itself among its siblings


def digest_of(*values: Column) -> Column:
    """SHA-256 of values, each written as ``-`` if NULL, else as its length in bytes, a colon and its text."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(written, values)), 256)


def nodes_of(levels: int) -> int:
    """How many nodes a complete tree of so many levels has."""
    return (ARITY ** levels - 1) // (ARITY - 1)


def address(levels: int, depth: int, index: int) -> int:
    """Where the node ``index`` of a depth (0: the root) lies in the van Emde Boas order of a tree of so many levels."""
    if levels == 1:
        return 0
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, index)
    lower, span = levels - upper, ARITY ** (depth - upper)
    return nodes_of(upper) + index // span * nodes_of(lower) + address(lower, depth - upper, index % span)


@lru_cache(maxsize=None)
def _addresses(height: int) -> list[list[int]]:
    """The first byte of every node of a block, by its level above the leaves and its index there."""
    return [[DIGEST_BYTES * address(height + 1, height - level, i) for i in range(ARITY ** (height - level))]
            for level in range(height + 1)]


def height_of(width: int, most: int) -> int:
    """How many levels a block has in a tree with so many leaves: as many as lead to a single node, but ``most`` at most."""
    height = 0
    while height < most and ARITY ** height < width:
        height += 1
    return height


def block_nodes(leaves: list[str], height: int) -> bytes:
    """All nodes over the given leaf digests, in van Emde Boas order. Places without a node hold zeros."""
    out = bytearray(DIGEST_BYTES * nodes_of(height + 1))
    for level, places in enumerate(_addresses(height)):
        for place, digest in zip(places, leaves):
            out[place:place + DIGEST_BYTES] = bytes.fromhex(digest)
        if level < height:
            leaves = [hashlib.sha256("".join(leaves[i:i + ARITY]).encode()).hexdigest() for i in range(0, len(leaves), ARITY)]
    return bytes(out)


def path_in_block(nodes: bytes, height: int, count: int, leaf: int) -> list[str]:
    """For each level from a leaf to the root of its block: the digests of its run, with ``OWN`` in its own place."""
    path = []
    for places in _addresses(height)[:height]:
        first = leaf - leaf % ARITY
        path.append("".join(OWN if i == leaf else nodes[places[i]:places[i] + DIGEST_BYTES].hex()
                            for i in range(first, min(first + ARITY, count))))
        leaf, count = leaf // ARITY, -(-count // ARITY)
    return path


def _builder(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the nodes of every block and the digest at its root."""
    kept = ["tree", "block", "width", "items"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heights = [height_of(width, most) for width in batch.column("width").to_pylist()]
            nodes = [block_nodes(leaves, height) for leaves, height in zip(batch.column("digests").to_pylist(), heights)]
            roots = [block[:DIGEST_BYTES].hex() for block in nodes]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(nodes, pa.binary()), pa.array(roots, pa.string())],
                                             [*kept, "nodes", "root"])

    return run


def _reader(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row for each leaf of every block: its item, its place in the tree and its path to the root of all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch[i:i + BLOCKS_AT_ONCE] for batch in batches for i in range(0, batch.num_rows, BLOCKS_AT_ONCE)):
            items = part.column("items")
            blocks = zip(*[part.column(c).to_pylist() for c in ("block", "width", "nodes", "path")],
                         items.value_lengths().to_pylist())
            rows, places, paths = [], [], []
            for row, (block, width, nodes, above, count) in enumerate(blocks):
                height = height_of(width, most)
                for leaf in range(count):
                    rows.append(row)
                    places.append(block * ARITY ** most + leaf)
                    paths.append(path_in_block(nodes, height, count, leaf) + above)
            yield pa.RecordBatch.from_arrays(
                [part.column("tree").take(pa.array(rows, pa.int64())), pa.array(places, pa.int64()), items.flatten(),
                 pa.array(paths, pa.list_(pa.string()))], ["tree", "place", "item", "path"])

    return run


@dataclass(frozen=True)
class Forest:
    """Trees as stored layers of blocks, the lowest first, and ``roots``: each ``tree`` with its ``root``."""

    height: int
    layers: list[DataFrame]
    roots: DataFrame

    def paths(self, above: DataFrame) -> DataFrame:
        """``tree``, ``place``, ``item`` and ``path`` of every leaf. ``above`` holds the ``path`` that each ``tree`` goes on with.

        The path of a block's root is found in the layer above and handed down to the block.
        """
        ends = above.select("tree", F.lit(0).cast("long").alias("block"), F.lit(True).alias("top"), "path")
        found = None
        for layer in reversed(self.layers):
            known = ends if found is None else ends.unionAll(
                found.select("tree", F.col("place").alias("block"), F.lit(False).alias("top"), "path"))
            known = known.withColumnsRenamed({"tree": "of_tree", "block": "of_block"})
            same = (F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("block") == F.col("of_block"))
                    & ((F.col("width") <= ARITY ** self.height) == F.col("top")))
            tree, items = (layer.schema[c].dataType for c in ("tree", "items"))
            found = layer.join(known, same).select("tree", "block", "width", "items", "nodes", "path").mapInArrow(
                _reader(self.height), f"tree {tree.simpleString()}, place long, item {items.elementType.simpleString()}, path array<string>")
        return found


def plant(leaves: DataFrame, height: int) -> Forest:
    """Build a tree over the leaves of each ``tree``, given their ``place`` (from 0), ``digest``, ``item`` and the tree's ``width``."""
    layers, roots, span = [], None, ARITY ** height
    while roots is None or not leaves.isEmpty():
        blocks = leaves.groupBy("tree", F.floor(F.col("place") / span).alias("block"), "width").agg(
            F.array_sort(F.collect_list(F.struct("place", "digest", "item"))).alias("leaves"))  # at most ``span`` of them
        tree, item = (leaves.schema[c].dataType.simpleString() for c in ("tree", "item"))
        layer = stored(blocks.select("tree", "block", "width", F.col("leaves.digest").alias("digests"), F.col("leaves.item").alias("items"))
                       .mapInArrow(_builder(height), f"tree {tree}, block long, width long, items array<{item}>, nodes binary, root string"))
        layers.append(layer)
        done = layer.filter(F.col("width") <= span).select("tree", "root")
        roots = done if roots is None else roots.unionAll(done)
        leaves = layer.filter(F.col("width") > span).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("width") / span).alias("width"), F.col("root").alias("digest"),
            F.lit(0).alias("item"))
    return Forest(height, layers, roots)


def proofs(rows: DataFrame, digest: str = "leaf", source: str = "source", order: str = "doc_id",
           height: int = HEIGHT) -> DataFrame:
    """Build the manifest of ``rows`` and return them with ``subroot``, ``root`` and ``path``.

    The rows of a source (NULL is one, and comes first) are ordered by ``order`` and then ``digest``, and the sources by
    their bytes. ``path`` has one text for each level from the row to the root: the digests of the node's run from left to
    right, with ``*`` in place of the node itself. A source with one row has that row's digest as its ``subroot``. Columns
    of any name come through, but for those three. An empty table gives an empty one.
    """
    names = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    inner = rows.select(F.col(source).alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"),
                        F.struct(*names).alias("item"))
    placed = ranked(inner, ["tree"], ["order", "digest"])
    sizes = small_side(placed.groupBy(F.col("tree").alias("of_tree")).agg(F.count(F.lit(1)).alias("width")))
    leaves = placed.join(sizes, F.col("tree").eqNullSafe(F.col("of_tree"))).select(
        "tree", (F.col("position") - F.col("start")).alias("place"), "width", "digest", "item")
    sources = plant(leaves, height)

    subroots = ranked(sources.roots, ["tree"])
    whole = plant(subroots.select(F.lit(0).alias("tree"), F.col("position").alias("place"), F.lit(subroots.count()).cast("long").alias("width"),
                                  F.col("root").alias("digest"), F.struct("tree", F.col("root").alias("subroot")).alias("item")), height)
    upper = stored(whole.paths(whole.roots.select("tree", F.array().cast("array<string>").alias("path")))
                   .crossJoin(F.broadcast(whole.roots.select("root")))  # one row
                   .select("item.*", "root", "path"))
    paths = sources.paths(upper.select("tree", "path"))
    tops = small_side(upper.select(F.col("tree").alias("of_tree"), "subroot", "root"))
    return paths.join(tops, F.col("tree").eqNullSafe(F.col("of_tree"))).select("item.*", "subroot", "root", "path")


def folded(digest: Column, path: Column) -> Column:
    """The root that a row's digest leads to along its path; equal to the true root only if the row is unchanged."""
    return F.aggregate(path, digest, lambda node, level: F.sha2(F.replace(level, F.lit(OWN), node), 256))


def siblings_digest(path: Column) -> Column:
    """One digest of all siblings on a path, level by level and from left to right."""
    return F.sha2(F.replace(F.array_join(path, ""), F.lit(OWN), F.lit("")), 256)
