"""Streaming refresh: micro-batches equal sequential batch runs; restarts and replays change nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import approx_rows
from salestar.plans import reports
from salestar.plans import star as st
from salestar.sources.tables import TableStore, new_run_folder, read_table
from salestar.streaming.refresh import apply_deliveries, publish_profit_by_category, refresh_star_stream


def snapshot(store: TableStore) -> dict:
    star = st.load_star(store)
    out = {name: star[name].count() for name in st.STAR_TABLES}
    out["profit"] = round(star.fact.agg(F.sum("total_profit")).first()[0], 4)
    out["fact_ids"] = approx_rows(star.fact.select("sale_id", "quantity").collect())
    return out


def test_stream_matches_sequential_runs_and_survives_restart(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    raw, inc = read_table(spark, sf, "raw_sales"), read_table(spark, sf, "raw_sales_increment")
    batches = sorted(r[0] for r in inc.select("batch_no").distinct().collect())

    expected = TableStore(spark, new_run_folder(spark, "sequential"))
    st.build_star(raw, expected)
    for b in batches:
        st.refresh_star(inc.where(F.col("batch_no") == b), expected)

    streamed = TableStore(spark, new_run_folder(spark, "streamed"))
    st.build_star(raw, streamed)
    landing = streamed.path("_deliveries")
    checkpoint = streamed.path("_checkpoint")
    half = len(batches) // 2
    # Deliveries arrive as files; the stream is stopped after the first half and restarted.
    for b in batches[:half]:
        inc.where(F.col("batch_no") == b).coalesce(1).write.parquet(os.path.join(landing, f"batch={b:04d}"))
    refresh_star_stream(spark, landing, streamed, checkpoint, publish=publish_profit_by_category)
    for b in batches[half:]:
        inc.where(F.col("batch_no") == b).coalesce(1).write.parquet(os.path.join(landing, f"batch={b:04d}"))
    refresh_star_stream(spark, landing, streamed, checkpoint, publish=publish_profit_by_category)
    assert snapshot(streamed) == snapshot(expected)

    published = streamed.read("published_profit_by_category").collect()
    assert approx_rows(published) == approx_rows(reports.profit_by_category(st.load_star(streamed)).collect())

    # Replaying a delivery that was already applied adds nothing.
    before = snapshot(streamed)
    apply_deliveries(inc.where(F.col("batch_no") == batches[0]), streamed)
    assert snapshot(streamed) == before


def test_incremental_rollup_equals_full_rebuild(spark, data_dir):
    for folder in ("sf0.001", "sf0.01"):
        sf = os.path.join(data_dir, folder)
        raw, inc = read_table(spark, sf, "raw_sales"), read_table(spark, sf, "raw_sales_increment")
        store = TableStore(spark, new_run_folder(spark, "rollup"))
        st.build_star(raw, store)
        for b in sorted(r[0] for r in inc.select("batch_no").distinct().collect()):
            star = st.refresh_star(inc.where(F.col("batch_no") == b), store)
            rebuilt = st.dim_profit_cost(star.fact, star.product)
            assert approx_rows(star.profit_cost.collect()) == approx_rows(rebuilt.collect()), (folder, b)


def test_layout_of_a_delivery_does_not_matter(spark, data_dir):
    """One file, a folder of mixed files and the order of files give the same star."""
    sf = os.path.join(data_dir, "sf0.001")
    raw, inc = read_table(spark, sf, "raw_sales"), read_table(spark, sf, "raw_sales_increment")
    found = []
    for files in (1, 4):
        store = TableStore(spark, new_run_folder(spark, "layout"))
        st.build_star(raw, store)
        inc.repartition(files).write.parquet(store.path("_deliveries"))
        refresh_star_stream(spark, store.path("_deliveries"), store, store.path("_checkpoint"))
        found.append(snapshot(store))
    assert found[0] == found[1]


def test_rollup_is_right_after_a_stopped_refresh(spark, data_dir, monkeypatch):
    sf = os.path.join(data_dir, "sf0.001")
    raw, inc = read_table(spark, sf, "raw_sales"), read_table(spark, sf, "raw_sales_increment")
    store = TableStore(spark, new_run_folder(spark, "stopped"))
    st.build_star(raw, store)
    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "replace", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            st.refresh_star(inc, store)  # the fact is appended, the rollup is not written
    star = st.refresh_star(inc, store)
    assert approx_rows(star.profit_cost.collect()) == approx_rows(st.dim_profit_cost(star.fact, star.product).collect())


def test_a_stopped_batch_goes_on_with_the_next_delivery(spark, monkeypatch):
    """Deliveries are taken in order, NULL first, and those on record are skipped."""
    applied = []

    def refresh(delivery, store):
        number = delivery.first().batch_no
        if number == 2 and applied == [None, 1]:
            raise RuntimeError("stopped")
        applied.append(number)

    monkeypatch.setattr("salestar.streaming.refresh.refresh_star", refresh)
    store = TableStore(spark, new_run_folder(spark, "progress"))
    batch = spark.createDataFrame([(2,), (None,), (1,), (3,), (1,)], "batch_no int")
    with pytest.raises(RuntimeError, match="stopped"):
        apply_deliveries(batch, store, progress=store.path("_progress"))
    applied.append("restart")
    assert apply_deliveries(batch, store, progress=store.path("_progress")) == [2, 3]
    assert applied == [None, 1, "restart", 2, 3]
    assert apply_deliveries(batch, store, progress=store.path("_progress")) == []
