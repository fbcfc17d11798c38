"""Odd rows: malformed nested cells, wrong JSON types, versions, NULLs and empty tables.

All rows here, including the deliberately broken JSON cells, are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from conftest import approx_rows, cell, raw_frame, sale
from salestar.functions import json_cells
from salestar.operators.incremental import above_high_water_mark, upsert_by_key
from salestar.operators.quality import check_quantity
from salestar.plans import reports
from salestar.plans import star as st
from salestar.sources.tables import TableStore, new_run_folder


def product(pid, name="P", category="C", unit_cost=1.0, unit_price=2.0):
    return {"ProductID": pid, "ProductName": name, "Category": category, "UnitCost": unit_cost,
            "UnitPrice": unit_price}


def test_nested_cell_shapes_flatten_as_specified(spark):
    cells = [
        None,                               # SQL NULL: nothing
        "null",                             # JSON null: nothing
        "[]",                               # empty array: nothing
        '"text"',                           # scalar: nothing
        '[{"ProductID": 1',                 # truncated JSON: nothing
        "[null]",                           # one element, all fields NULL
        json.dumps(product(2)),             # bare object: one all-NULL row per field
        cell(product(3), product(4)),       # two objects: two rows
        "  " + cell(product(5)) + "  ",     # whitespace around the JSON
    ]
    raw = raw_frame(spark, [sale(i, 1, "2024-01-01", 1, 1, 1, product_cell=c) for i, c in enumerate(cells)])
    dim = st.dim_product(raw)
    got = approx_rows(dim.collect())
    assert got == approx_rows([(None, None, None, None, None), (3, "P", "C", 1.0, 2.0), (4, "P", "C", 1.0, 2.0),
                               (5, "P", "C", 1.0, 2.0)])
    shapes = {r.c: r.s for r in raw.select(F.col("product").alias("c"), json_cells.cell_shape("product").alias("s"))
              .collect()}
    assert shapes[None] == "sql_null" and shapes["null"] == "json_null" and shapes["[]"] == "empty_array"
    assert shapes['"text"'] == "scalar" and shapes['[{"ProductID": 1'] == "invalid"
    assert shapes["[null]"] == "array" and shapes[json.dumps(product(2))] == "object"


def test_only_whole_json_values_are_valid(spark):
    good = ['[{"ProductID": 1}]', "null", " 7 ", '"a, ]} b"', "{}", "[[1], [2]]"]
    bad = ['[{"ProductID": 1}] xyz', "[1]]", "[1]],[2]", "1, 2", '1, "a": 2', '{"a": 1}}', "{}{}", "", " "]
    df = spark.createDataFrame([(c,) for c in good + bad], "c string")
    valid = {r.c: r.ok for r in df.select("c", json_cells.is_valid_json("c").alias("ok")).collect()}
    assert valid == {**dict.fromkeys(good, True), **dict.fromkeys(bad, False)}
    raw = raw_frame(spark, [sale(1, 1, "2024-01-01", 1, 1, 1, product_cell=bad[0])])
    assert st.dim_product(raw).count() == 0


def test_shape_of_a_cell_takes_one_parse(spark):
    cells = {" [ ] ": "empty_array", "\n[\t[]]": "array", "\r{}": "object", " null ": "json_null", "-1": "scalar", "false": "scalar",
             "[] x": "invalid", "nul": "invalid", "\u00a0[]": "invalid"}
    df = spark.createDataFrame([(c,) for c in cells], "c string").select("c", json_cells.cell_shape("c").alias("s"))
    assert {r.c: r.s for r in df.collect()} == cells
    assert df._jdf.queryExecution().optimizedPlan().toString().count("parseJson") <= 1


def test_equal_cells_are_parsed_once(spark):
    """One product in many sales is one cell to parse, and one row."""
    raw = raw_frame(spark, [sale(i, 1, "2024-01-01", 1, 1, 1, product_cell=cell(product(i % 2))) for i in range(50)])
    dim = st.dim_product(raw)
    assert sorted(r.product_id for r in dim.collect()) == [0, 1]
    plan = dim._jdf.queryExecution().optimizedPlan().toString().splitlines()
    parse = next(n for n, line in enumerate(plan) if "parseJson" in line)
    assert any("Aggregate" in line for line in plan[parse:])  # made distinct before the parse


def test_typed_fields_round_and_read_numeric_strings(spark):
    review = [{"ReviewID": "7", "ProductID": 2.5, "CustomerID": -2.5, "Rating": "4", "Comment": 12},
              {"ReviewID": 8, "Rating": 4.5, "Comment": {"a": 1}},
              {"ReviewID": "x", "Rating": 6, "Comment": ""}]
    raw = raw_frame(spark, [sale(1, 1, "2024-01-01", 1, 1, 1, review_cell=json.dumps(review))])
    got = approx_rows(st.dim_review(raw).collect())
    assert got == approx_rows([(7, 3, -3, 4, "12"), (8, None, None, 5, '{"a":1}'), (None, None, None, 6, "")])


def test_two_versions_double_the_fact(spark):
    rows = [sale(1, 2, "2024-01-01", 1, 1, 10, product_cell=cell(product(10, unit_price=5.0))),
            sale(2, 3, "2024-02-01", 1, 1, 10, product_cell=cell(product(10, unit_price=6.0))),
            sale(3, 1, "2024-02-01", 1, 1, 99, product_cell=cell(product(10, unit_price=6.0))),
            sale(None, 4, "2024-02-01", 1, 1, 10, product_cell=cell(product(10, unit_price=6.0)))]
    star = st.star_from_raw(raw_frame(spark, rows))
    assert star.product.count() == 2
    # Sales of product 10 appear once per version; product 99 has no dimension row.
    assert star.fact.count() == 6
    assert star.fact.where(F.col("product_id") == 99).count() == 0
    report = {(r.check_name, r.table_name): r.failures for r in st.star_quality(star).collect()}
    assert report[("unique", "dim_product")] == 1
    assert report[("unique", "fact_sales")] == 2
    assert report[("not_null", "fact_sales")] == 2
    assert report[("non_negative_quantity", "fact_sales")] == 0
    rollup = approx_rows(star.profit_cost.select("product_id", "total_quantity", "total_revenue").collect())
    assert rollup == approx_rows([(10, 18, 90.0), (10, 18, 108.0)])


def test_filter_and_selection_on_one_field_may_pass_by_different_labels(spark):
    rows = [sale(i, 1, "2024-01-01", 1, 1, 10, product_cell=cell(product(10, category=c))) for i, c in enumerate("AB")]
    star = st.star_from_raw(raw_frame(spark, rows))
    both = reports.cross_filters({"category": ["A"]}, {"category": ["B"]}, None)
    assert reports.total_profit_kpi(star, both).first().total_profit == 4.0  # two sales, each under two versions
    neither = reports.cross_filters({"category": ["A"]}, {"category": ["C"]}, None)
    assert reports.total_profit_kpi(star, neither).first().total_profit is None


def test_a_stored_product_dimension_spares_the_sales_a_shuffle(spark):
    rows = [sale(i, 1, "2024-01-01", 1, 1, 10, product_cell=cell(product(10))) for i in range(3)]
    raw = raw_frame(spark, rows)
    products = TableStore(spark, new_run_folder(spark, "products")).replace("dim_product", st.dim_product(raw))
    fact = st.star_from_raw(raw, products).fact
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert approx_rows(fact.collect()) == approx_rows(st.star_from_raw(raw).fact.collect())


def test_quantity_check_flags_only_negative(spark):
    rows = [sale(i, q, "2024-01-01", 1, 1, 10, product_cell=cell(product(10)))
            for i, q in enumerate([-1, 0, None, 5])]
    fact = st.star_from_raw(raw_frame(spark, rows)).fact
    assert [r.quantity for r in check_quantity(fact).collect()] == [-1]


def test_unknown_customer_reports_under_null_name(spark):
    rows = [sale(1, 1, "2024-01-01", 1, 1, 10, product_cell=cell(product(10)),
                 customer_cell=cell({"CustomerID": 1, "CustomerName": "Ada"})),
            sale(2, 1, "2024-01-01", 1, 2, 10, product_cell=cell(product(10))),
            sale(3, 1, "2024-01-01", 1, None, 10, product_cell=cell(product(10)))]
    star = st.star_from_raw(raw_frame(spark, rows))
    got = [(r.customer_name, r.total_profit) for r in reports.profit_by_customer(star).collect()]
    assert got == [(None, 2.0), ("Ada", 1.0)]
    # A NULL member selects rows whose label is NULL, including unmatched keys.
    assert reports.total_profit_kpi(star, {"customer_name": [None]}).first().total_profit == 2.0


def test_no_previous_year_gives_null_change_and_zero_parts(spark):
    rows = [sale(1, 3, "2024-01-01", 1, 1, 10, product_cell=cell(product(10)))]
    row = reports.order_kpi(st.star_from_raw(raw_frame(spark, rows))).first()
    assert row.previous_year_units is None and row.pct_change_units is None
    assert row.pct_change_units_positive == 0.0 and row.pct_change_units_negative == 0.0


def test_negative_base_flips_the_sign(spark):
    rows = [sale(1, 1, "2023-05-01", 1, 1, 10, product_cell=cell(product(10, unit_cost=12.0, unit_price=2.0))),
            sale(2, 1, "2024-05-01", 1, 1, 11, product_cell=cell(product(11, unit_cost=2.0, unit_price=12.0)))]
    row = reports.profit_kpi(st.star_from_raw(raw_frame(spark, rows))).first()
    assert (row.previous_year_profit, row.latest_year_profit) == (-10.0, 10.0)
    assert row.pct_change_profit == pytest.approx(-2.0)
    assert row.pct_change_profit_positive == pytest.approx(-2.0)
    assert row.pct_change_profit_negative == 0.0


def test_high_water_mark_rules(spark):
    stored = spark.createDataFrame([(1,), (5,), (None,)], "k bigint")
    delta = spark.createDataFrame([(3,), (5,), (6,), (None,)], "k bigint")
    assert sorted(r.k for r in above_high_water_mark(delta, stored, "k").collect()) == [6]
    empty = spark.createDataFrame([(None,)], "k bigint")
    assert sorted(r.k for r in above_high_water_mark(delta, empty, "k").collect()) == [3, 5, 6]


def test_upsert_replaces_accepted_keys_and_rejects_ambiguous_ones(spark):
    stored = spark.createDataFrame([(1, "a"), (1, "a2"), (2, "b"), (None, "n")], "k bigint, v string")
    delta = spark.createDataFrame([(1, "A"), (1, "A"), (3, "C"), (4, "x"), (4, "y"), (None, "z")],
                                  "k bigint, v string")
    merge = upsert_by_key(stored, delta, "k")
    assert approx_rows(merge.merged.collect()) == approx_rows([(1, "A"), (2, "b"), (3, "C"), (None, "n")])
    assert approx_rows(merge.rejected.collect()) == approx_rows([(4, "x"), (4, "y"), (None, "z")])


def test_labels_keep_case_and_spaces(spark):
    rows = [sale(1, 1, "2024-01-01", 1, 1, 10, product_cell=cell(product(10, category="Kitchen"))),
            sale(2, 1, "2024-01-01", 1, 1, 11, product_cell=cell(product(11, category=" Kitchen"))),
            sale(3, 1, "2024-01-01", 1, 1, 12, product_cell=cell(product(12, category="KITCHEN")))]
    star = st.star_from_raw(raw_frame(spark, rows))
    assert sorted(r.category for r in reports.profit_by_category(star).collect()) == [" Kitchen", "KITCHEN",
                                                                                       "Kitchen"]
    assert reports.total_profit_kpi(star, {"category": ["Kitchen"]}).first().total_profit == 1.0


def test_labels_format_amounts_and_percentages(spark):
    from salestar.functions.measures import change_label, euro_label, percent_label
    df = spark.createDataFrame([(1234.5,), (-0.25,), (0.125,), (None,), (0.0,)], "v double")
    got = [tuple(r) for r in df.select(euro_label("v"), percent_label("v"), change_label("v")).collect()]
    assert got == [(" €1,234.50", "123,450.00%", "▲ 123,450.00%"), ("- €0.25", "-25.00%", "▼ 25.00%"),
                   (" €0.13", "12.50%", "▲ 12.50%"), (None, None, None), (" €0.00", "0.00%", "")]
