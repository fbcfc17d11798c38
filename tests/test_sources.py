"""CSV files: exact round trip, malformed lines kept aside, and exactly-once streaming ingest."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import approx_rows
from salestar.plans import reports
from salestar.plans import star as st
from salestar.sources.csv_files import (
    CORRUPT, read_sales_csv, read_stream_staged, stage_sales_stream, write_sales_csv,
)
from salestar.sources.tables import RAW_COLUMNS, new_run_folder, read_table


def test_csv_round_trip_is_exact(spark, data_dir):
    raw = read_table(spark, os.path.join(data_dir, "sf0.001"), "raw_sales")
    folder = new_run_folder(spark, "csv-round-trip")
    write_sales_csv(raw, folder)
    back = read_sales_csv(spark, folder).select(*RAW_COLUMNS, CORRUPT).collect()
    assert all(r[CORRUPT] is None for r in back)
    assert approx_rows([tuple(r)[:-1] for r in back]) == approx_rows(raw.select(*RAW_COLUMNS).collect())


def test_malformed_lines_are_kept_aside(spark, tmp_path):
    header = ",".join(RAW_COLUMNS)
    # Made-up file with one good line and one line whose quantity is not a number.
    good = '1,2,2024-08-01 10:00:00,3,7,10,,1,,"[{""CustomerID"": 7}]",,,,,,'
    bad = "2,two,2024-08-01 10:00:00,3,7,10,,1,,,,,,,,"
    path = tmp_path / "landing.csv"
    path.write_text("\n".join([header, good, bad]) + "\n")
    df = read_sales_csv(spark, str(path))
    rows = {r.sale_id: r for r in df.collect()}
    assert rows[1][CORRUPT] is None and rows[1].customer == '[{"CustomerID": 7}]'
    assert rows[2][CORRUPT] == bad


def test_stream_ingest_loads_each_file_once(spark, data_dir):
    raw = read_table(spark, os.path.join(data_dir, "sf0.001"), "raw_sales")
    root = new_run_folder(spark, "csv-stream")
    landing, table, checkpoint = (os.path.join(root, n) for n in ("landing", "table", "checkpoint"))
    first = raw.where(F.col("sale_id") % 2 == 0)
    second = raw.where((F.col("sale_id") % 2 == 1) | F.col("sale_id").isNull())
    write_sales_csv(first, os.path.join(landing, "day1"))
    stage_sales_stream(spark, landing + "/*", table, checkpoint)
    stage_sales_stream(spark, landing + "/*", table, checkpoint)  # nothing new: adds nothing
    assert read_stream_staged(spark, table).count() == first.count()
    write_sales_csv(second, os.path.join(landing, "day2"))
    stage_sales_stream(spark, landing + "/*", table, checkpoint)
    staged = read_stream_staged(spark, table)
    assert approx_rows(staged.select(*RAW_COLUMNS).collect()) == approx_rows(raw.select(*RAW_COLUMNS).collect())


def test_views_and_latest_year_rows(spark, data_dir):
    star = st.star_from_raw(read_table(spark, os.path.join(data_dir, "sf0.001"), "raw_sales"))
    names = st.register_views(star, "sv_")
    assert set(names) == {"sv_" + n for n in st.STAR_TABLES}
    assert spark.sql("SELECT COUNT(*) FROM sv_fact_sales").first()[0] == star.fact.count()
    latest = reports.latest_year_rows(star.fact)
    years = {r[0] for r in latest.select(F.year("sale_date")).distinct().collect()}
    assert years == {star.fact.agg(F.max(F.year("sale_date"))).first()[0]}


def test_compact_labels(spark):
    from salestar.functions.measures import compact_euro_label
    df = spark.createDataFrame([(12345.0,), (-1250000.0,), (None,)], "v double")
    got = [tuple(r) for r in df.select(compact_euro_label("v", "K"), compact_euro_label("v", "M")).collect()]
    assert got == [(" €12K", " €0.01M"), ("- €1,250K", "- €1.25M"), (None, None)]
