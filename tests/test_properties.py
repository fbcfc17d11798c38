"""Operators against plain-Python brute force on random small tables with NULLs and repeats."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st_
from pyspark.sql import functions as F

from conftest import approx_rows
from salestar.operators.incremental import above_high_water_mark, upsert_by_key
from salestar.operators.labels import filter_by_label, totals_by_label

keys = st_.one_of(st_.none(), st_.integers(min_value=-3, max_value=6))
labels = st_.one_of(st_.none(), st_.sampled_from(["a", "b", "B", " a"]))
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(stored=st_.lists(keys, max_size=6), delta=st_.lists(keys, max_size=6))
def test_high_water_mark_matches_brute_force(spark, stored, delta):
    s = spark.createDataFrame([(k,) for k in stored], "k bigint")
    d = spark.createDataFrame([(k,) for k in delta], "k bigint")
    present = [k for k in stored if k is not None]
    mark = max(present) if present else None
    expected = sorted(k for k in delta if k is not None and (mark is None or k > mark))
    assert sorted(r.k for r in above_high_water_mark(d, s, "k").collect()) == expected


@SETTINGS
@given(stored=st_.lists(st_.tuples(keys, labels), max_size=6), delta=st_.lists(st_.tuples(keys, labels), max_size=6))
def test_upsert_matches_brute_force(spark, stored, delta):
    s = spark.createDataFrame(stored, "k bigint, v string")
    d = spark.createDataFrame(delta, "k bigint, v string")
    distinct = set(delta)
    per_key = defaultdict(set)
    for k, v in distinct:
        if k is not None:
            per_key[k].add(v)
    accepted = [(k, v) for k, v in distinct if k is not None and len(per_key[k]) == 1]
    accepted_keys = {k for k, _ in accepted}
    expected = [(k, v) for k, v in stored if k is None or k not in accepted_keys] + accepted
    rejected = [(k, v) for k, v in distinct if k is None or len(per_key[k]) > 1]
    merge = upsert_by_key(s, d, "k")
    assert approx_rows(merge.merged.collect()) == approx_rows(expected)
    assert approx_rows(merge.rejected.collect()) == approx_rows(rejected)


@SETTINGS
@given(facts=st_.lists(st_.tuples(keys, st_.integers(min_value=-5, max_value=9)), max_size=8),
       dim=st_.lists(st_.tuples(keys, labels), max_size=6),
       members=st_.lists(labels, min_size=1, max_size=2))
def test_label_totals_and_filters_match_brute_force(spark, facts, dim, members):
    fact = spark.createDataFrame([(k, float(p)) for k, p in facts], "k bigint, p double")
    d = spark.createDataFrame(dim, "k bigint, label string")
    pairs = {(k, lb) for k, lb in dim if k is not None}
    labels_of = defaultdict(set)
    for k, lb in pairs:
        labels_of[k].add(lb)

    totals = defaultdict(list)
    for k, p in facts:
        for lb in (labels_of[k] if k in labels_of else {None}):
            totals[lb].append(p)
    expected = [(lb, float(sum(ps))) for lb, ps in totals.items()]
    got = totals_by_label(fact, d, "k", ["label"], {"p": F.col("p")}, exact=["p"]).select(
        "label", F.col("p").cast("double")).collect()
    assert approx_rows(got) == approx_rows(expected)

    wanted = set(members)
    passing = [(k, float(p)) for k, p in facts
               if (labels_of[k] if k in labels_of else {None}) & wanted]
    got = filter_by_label(fact, d, "k", "label", list(members)).collect()
    assert approx_rows(got) == approx_rows(passing)
