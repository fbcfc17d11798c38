"""Vector searches against brute force, with ties, repeated vectors and rows that take no part."""

from __future__ import annotations

import numpy as np

from salestar.llm import curve_neighbours, hilbert, top_products


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = cells[np.argsort(hilbert.keys(cells, 3))]
    assert len(set(hilbert.keys(cells, 3))) == 512 and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_searches_equal_brute_force(spark):
    random = np.random.default_rng(0)
    vectors = random.normal(size=(1500, 16)).round(2)
    vectors[100:500] = vectors[0]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2100, [None] * 16), (2200, [float("nan")] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    ids, whole = np.arange(1500), np.floor(vectors * 1024).astype(np.int64)
    near, products = [], []
    for query in range(0, 1500, 100):
        other = ids != query
        for scores, out in ((np.sqrt(((vectors - vectors[query]) ** 2).sum(1)), near), (-(whole @ whole[query]), products)):
            order = np.lexsort((ids[other], scores[other]))[:10]
            out += [(query, rank, int(ids[other][i]), scores[other][i]) for rank, i in enumerate(order, 1)]
    got = sorted(map(tuple, curve_neighbours.search(frame, "id % 100 = 0").collect()))
    assert [r[:3] for r in got] == [r[:3] for r in near] and np.allclose([r[3] for r in got], [r[3] for r in near])
    got = top_products.search(frame, frame.filter("vec_id % 100 = 0")).collect()
    assert sorted(map(tuple, got)) == [(q, rank, i, -score) for q, rank, i, score in products]


def test_repeated_rows_count_and_odd_lengths_do_not(spark):
    vectors = {0: [1.0, 2.0], 100: [1.0, 2.0], 1: [1.0, 2.5], 2: [3.0, 3.0], 3: [0.5, 0.5]}
    rows = [*vectors.items(), (1, vectors[1]), (2, vectors[2]), (0, vectors[0]), (4, [1.0]), (5, [1.0, 2.0, 3.0]), (200, [7.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = lambda found: [r.vec_id for r in sorted(found.filter("query_id = 0").collect(), key=lambda r: r["rank"])]
    near = curve_neighbours.search(frame, "id % 100 = 0", k=4)
    products = top_products.search(frame, frame.filter("vec_id % 100 = 0"), k=4)
    assert asked(near) == [100, 1, 1, 3] and asked(products) == [2, 2, 1, 1]
    assert {r.query_id for r in near.collect()} == {r.query_id for r in products.collect()} == {0, 100}
    none = frame.limit(0)
    assert curve_neighbours.search(none, "id % 100 = 0").count() == top_products.search(none, none).count() == 0


def test_few_exact_vectors_are_read(spark):
    vectors = np.random.default_rng(1).normal(size=(4000, 32)).round(3)
    whole = np.floor(vectors * 1024).astype(int)
    rows = spark.createDataFrame([(i, i, v.tolist()) for i, v in enumerate(whole)], "row long, id long, vector array<long>")
    found = top_products.candidates(rows, rows.filter("id % 1000 = 0").select("id", "vector"), 10)
    assert 40 <= found.count() < 400
