"""Stored tables: replacement, key ranges that merges leave alone, and keys from file footers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import approx_rows
from salestar.sources import tables
from salestar.sources.tables import TableStore

SCHEMA = "id bigint, value string"


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def files_by_range(store, name):
    rows = store.spark.read.parquet(store.path(name)).select("range_of_id", F.input_file_name()).distinct().collect()
    return {key: {r[1] for r in rows if r[0] == key} for key in {r[0] for r in rows}}


def test_merge_rewrites_only_ranges_with_changes(spark, store, monkeypatch):
    monkeypatch.setattr(tables, "RANGE_KEYS", 10)
    rows = [(i, "old") for i in range(40)] + [(None, "no key")]
    store.replace("t", spark.createDataFrame(rows, SCHEMA))
    delta = spark.createDataFrame([(5, "new"), (7, "a"), (7, "b"), (None, "x")], SCHEMA)
    store.merge("t", delta, "id")  # the first merge stores the table by ranges
    before = files_by_range(store, "t")
    assert set(before) == {0, 1, 2, 3, None}
    merge = store.merge("t", spark.createDataFrame([(12, "new"), (41, "new"), (25, "a"), (25, "b")], SCHEMA), "id")
    after = files_by_range(store, "t")
    assert {key for key in after if after[key] != before.get(key)} == {1, 4}
    want = [(i, "new" if i in (5, 12, 41) else "old") for i in [*range(40), 41]] + [(None, "no key")]
    assert approx_rows(store.read("t").collect()) == approx_rows(want) == approx_rows(merge.merged.collect())
    assert approx_rows(merge.rejected.collect()) == [(25, "a"), (25, "b")]
    store.append("t", spark.createDataFrame([(42, "later")], SCHEMA))
    assert store.read("t").columns == ["id", "value"] and store.largest_key("t", "id") == 42


def test_a_failed_replacement_leaves_the_table(spark, store):
    store.replace("t", spark.createDataFrame([(1, "kept")], SCHEMA))
    with pytest.raises(Exception, match="stopped"):
        store.replace("t", store.read("t").select(F.raise_error(F.lit("stopped")).cast("bigint").alias("id"), "value"))
    assert [tuple(r) for r in store.read("t").collect()] == [(1, "kept")]
    store.replace("t", store.read("t").withColumn("value", F.lit("read from itself")))
    assert [tuple(r) for r in store.read("t").collect()] == [(1, "read from itself")]


def test_largest_key_comes_from_footers(spark, store):
    store.replace("t", spark.range(1000).select("id", F.lit("x").alias("value")))
    plan = store._footers.read.parquet(store.path("t")).agg(F.max("id"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedAggregation: [MAX(id)]" in plan and store.largest_key("t", "id") == 999
    store.replace("t", spark.createDataFrame([(None, "x")], SCHEMA))
    assert store.largest_key("t", "id") is None
    store.replace("t", spark.createDataFrame([], SCHEMA))
    assert store.largest_key("t", "id") is None
    store.append("t", spark.createDataFrame([(None, "x"), (3, "y")], SCHEMA).repartition(2))
    assert store.largest_key("t", "id") == 3
