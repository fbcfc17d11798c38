"""Exact copies, the Merkle manifest, ranks and target resampling against plain Python versions, on small rows built here."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salestar.llm import exact_copies, jobs, merkle_manifest, ranks, target_resampling

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `name` string, `position` int, place int"


def document_rows() -> list[tuple]:
    """Invented documents: copies that differ in white space, one frequent source, NULLs, repeated, empty and long ones."""
    draw = random.Random(3)
    words = ["ab", "Cde", "f", "gh1", "été", "中文", "x" * 300, "the", "THE"]
    rows = []
    for i in range(260):
        text = draw.choice(["", None, "same text here", "same  text\nhere ", "same text\there",
                            " ".join(draw.choices(words, k=draw.randint(1, 60))) + draw.choice(["\n", "", "\n\nend"])])
        source = "big" if i % 3 else draw.choice([None, "", "b", "é", "z", f"s{i}"])
        rows.append((i * 7 % 263, text, draw.choice(["en", None]), source, draw.choice([None, i]), "n", 1, 2))
    return rows + [rows[5], rows[5], (900, "long " * 40_000, "en", "z", 1, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(document_rows(), SCHEMA).repartition(5)


@pytest.fixture
def folder(spark, tmp_path, documents):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "The THE ab"), (2, None), (3, "été gh1")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def as_sorted(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=str)


def test_ranks_equal_a_plain_sort(spark):
    rows = [(k, i) for i in range(400) for k in [None if i % 50 == 0 else "hot" if i % 3 else f"k{i % 20}"]]
    df = spark.createDataFrame(rows, "position string, n int").repartition(6)
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    first = {}
    for place, (key, _) in enumerate(want):
        first.setdefault(key, place)
    got = ranks.ranked(df, ["position"], ["n"], position="at")
    assert as_sorted(got.collect()) == as_sorted((k, n, place, first[k]) for place, (k, n) in enumerate(want))
    assert ranks.ranked(df.limit(0), ["position"]).count() == 0


@pytest.mark.parametrize("block_bytes", [8, exact_copies.BLOCK_BYTES])
def test_copies_equal_grouping_by_text(documents, block_bytes):
    rows = [(r.doc_id, r.text or "") for r in documents.collect()]
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), doc_id))
    want = []
    for doc_id, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text)
        first = min(groups[bare])
        want.append((doc_id, first[1], len(groups[bare]), first == (-len(text), doc_id), hashlib.sha256(bare.encode()).hexdigest()))
    assert as_sorted(exact_copies.label_copies(documents, block_bytes=block_bytes).collect()) == as_sorted(want)


def test_copies_with_null_ids_and_an_empty_table(spark):
    df = spark.createDataFrame([(None, "a b"), (None, "a b"), ("x", "ab"), ("y", "a b")], "doc_id string, text string")
    got = exact_copies.label_copies(df).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert as_sorted(got) == as_sorted([(None, "y", 4, False)] * 2 + [("x", "y", 4, False), ("y", "y", 4, True)])
    assert exact_copies.label_copies(df.limit(0)).count() == 0


def test_nodes_have_places_of_their_own():
    for levels in range(1, 7):
        places = [merkle_manifest.address(levels, depth, i) for depth in range(levels) for i in range(3 ** depth)]
        assert sorted(places) == list(range(merkle_manifest.nodes_of(levels)))
    # Four levels: the upper two come first, then each tree of two levels below them.
    assert [merkle_manifest.address(4, 2, i) for i in range(9)] == [4 + 4 * i for i in range(9)]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf what stands left and right of its node on every level."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for path, i in zip(paths, range(len(leaves))):
            first = at[i] // 3 * 3
            path.append(("".join(level[first:at[i]]), "".join(level[at[i] + 1:first + 3])))
            at[i] //= 3
        level = [sha("".join(level[i:i + 3])) for i in range(0, len(level), 3)]
    return level[0], paths


def test_manifest_equals_plain_trees(spark, folder, documents):
    def leaf(r, text):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.lang, r.n_chars, text)))

    sources = {}
    for r in documents.collect():
        lost = r.text and r.text.replace("\n", "") if zlib.crc32(str(r.doc_id).encode()) % 2 == 0 else r.text
        sources.setdefault(r.source, []).append((r.doc_id, leaf(r, r.text), leaf(r, lost)))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([x[1] for x in sorted(sources[s])]) for s in order]
    root, upper = plain_tree([t[0] for t in trees])
    want = []
    for source, (subroot, paths), above in zip(order, trees, upper):
        for (doc_id, own, found), path in zip(sorted(sources[source]), paths):
            node = found
            for left, right in path + above:
                node = sha(left + node + right)
            want.append((doc_id, own, subroot, root, sha("".join(a + b for a, b in path + above)), node, node == root))
    assert as_sorted(jobs.manifest_audit(spark, folder).collect()) == as_sorted(want)
    assert 0 < sum(not row[-1] for row in want) < len(want)

    leaves = spark.createDataFrame([(s, d, own) for s in order for d, own, _ in sources[s]], "source string, doc_id long, leaf string")
    for height in (1, 2):  # the same trees in several layers of blocks
        got = merkle_manifest.proofs(leaves, height=height).select("doc_id", "subroot", "root", merkle_manifest.siblings_digest(F.col("path")))
        assert as_sorted(got.collect()) == as_sorted((w[0], *w[2:5]) for w in want)


def test_manifest_of_an_empty_table(spark):
    assert merkle_manifest.proofs(spark.createDataFrame([], "source string, doc_id long, leaf string")).count() == 0


def test_checksums_of_features():
    values = [b"", b"a", b"b", b"ab", "中文".encode(), b"x" * 256, b"y" * 257, b"123456789"]
    assert target_resampling.checksums(pa.array(values, pa.binary())).tolist() == [zlib.crc32(v) for v in values]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_a_plain_version(spark, folder, documents, longest):
    def features(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(f.encode()) % 10_000 for f in runs]

    target = spark.read.parquet(f"{folder}/benchmark.parquet")
    rows = [(r.doc_id, *features(r.text)) for r in documents.collect()]
    s = Counter(b for r in rows for b in r[2])
    t = Counter(b for r in target.collect() for b in features(r.text)[1])
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    scored = []
    for doc_id, words, buckets in rows:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in buckets)
        h = int(sha(f"2024:{doc_id}")[:8], 16)
        scored.append([doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), words])
    fit = sorted((r for r in scored if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    drawn = [r[0] for r in fit[:len(fit) * 10 // 100]]
    if longest == 1:
        got = jobs.documents_like_benchmark(spark, folder)
    else:
        got = target_resampling.resample(documents, target, longest=longest)
    assert as_sorted(got.select("doc_id", "n_features", "weight", "score").collect()) == as_sorted(r[:4] for r in scored)
    assert [r.doc_id for r in got.filter("rank IS NOT NULL").orderBy("rank").collect()] == drawn
    assert drawn


def test_resampling_without_words_or_rows(spark):
    df = spark.createDataFrame([(1, None), (2, "?!"), (None, "word " * 30)], "doc_id long, text string")
    got = {r.doc_id: r for r in target_resampling.resample(df, df.limit(0), percent=100).collect()}
    assert got[1].weight == got[2].weight == 0 and got[None].score is None
    assert all(r.rank is None for r in got.values())
    assert target_resampling.resample(df.limit(0), df).count() == 0
