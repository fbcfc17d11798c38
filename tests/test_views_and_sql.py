"""Saved views against a per-view brute force, and every job against its reference SQL."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import approx_rows
from salestar.plans import duckdb_sql, jobs, reports, views
from salestar.plans import star as st
from salestar.sources.tables import read_table

SQL_CHECKED = [
    "nested_cell_shapes", "dim_customer", "dim_location", "dim_product", "dim_promotion", "dim_review",
    "dim_shipping", "fact_sales", "dim_profit_cost", "high_water_marks", "star_join_wide", "late_sales_skipped",
    "sales_without_product", "duplicate_keys", "null_key_rows", "negative_quantity_sales",
    "product_version_conflicts", "quality_report", "order_kpi", "profit_kpi", "profit_by_customer",
    "profit_by_location", "profit_by_category", "profit_by_product", "profit_by_promotion",
    "profit_by_shipping_method", "total_profit_kpi", "total_profit_kpi_filtered", "repeat_customers",
    "category_performance", "product_performance", "profit_seasonality", "geo_drilldown", "filter_domain",
    "latest_year_profit_by_category", "yoy_profit_by_country", "total_cost_by_category",
    "profit_by_category_filtered", "review_rating_by_product", "profit_cost_reconciliation",
    "profit_by_category_cross_filtered",
    "order_kpi_filtered",
    "profit_kpi_filtered",
    "profit_by_period",
    "kpi_series_endpoints",
    "profit_trend_line",
    "profit_over_time",
    "saved_view_totals",
    "saved_view_category_shares", "formatted_kpi_labels", "discount_and_shipping_exposure",
]
# Jobs that write and refresh a stored star; checked the same way.
SQL_CHECKED_STORED = [
    "stage_sales_files", "validate_staged_load", "landing_to_star",
    "build_star_full",
    "refresh_star_incremental",
    "dim_customer_incremental",
    "dim_location_incremental",
    "dim_product_incremental",
    "dim_promotion_incremental",
    "dim_review_incremental",
    "dim_shipping_incremental",
    "fact_sales_incremental",
    "rebuild_star_from_all_deliveries",
    "full_vs_incremental_diff",
    "dim_customer_upsert",
    "fact_sales_upsert",
    "upsert_star_by_key",
    "quality_gated_refresh",
    "refresh_star_stream",
    "stream_profit_by_category",
    "publish_star_views", "kpi_after_each_delivery", "nightly_load_history",
    "dimension_relationship_check", "customer_cohort_retention",
]


def folders(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_dir, "odd")):
        out.append(os.path.join(data_dir, "odd"))
    elif os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}
    for folder in folders(data_dir):
        con = duckdb.connect()
        for t in ("raw_sales", "raw_sales_increment", "saved_views", "landing_lines"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("name", SQL_CHECKED + SQL_CHECKED_STORED)
def test_job_matches_reference_sql(spark, duck, name):
    for folder, con in duck.items():
        df = getattr(jobs, name)(spark, folder)
        result = con.execute(getattr(duckdb_sql, name.upper() + "_SQL"))
        assert [c[0] for c in result.description] == df.columns
        assert approx_rows(df.collect()) == approx_rows(result.fetchall()), folder


def test_sorted_reports_are_in_profit_order(spark, data_dir):
    star = st.star_from_raw(read_table(spark, os.path.join(data_dir, "sf0.001"), "raw_sales"))
    for df, label in ((reports.profit_by_customer(star), "customer_name"),
                      (reports.profit_by_product(star), "product_name"),
                      (reports.repeat_customers(star), "customer_id")):
        rows = df.collect()
        keys = [(-(r.total_profit if r.total_profit is not None else float("-inf")),
                 r[label] is None, r[label] if r[label] is not None else "") for r in rows]
        assert keys == sorted(keys)


def test_unfiltered_shares_sum_to_one(spark, data_dir):
    star = st.star_from_raw(read_table(spark, os.path.join(data_dir, "sf0.001"), "raw_sales"))
    total = reports.profit_by_location(star).agg(F.sum("profit_share")).first()[0]
    assert total == pytest.approx(1.0)


def test_saved_views_match_one_query_per_view(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    star = st.star_from_raw(read_table(spark, folder, "raw_sales"))
    saved = read_table(spark, folder, "saved_views")
    grand = star.fact.agg(F.sum("total_profit")).first()[0]
    expected_totals, expected_shares = [], []
    for view_id in sorted(r.view_id for r in saved.select("view_id").distinct().collect()):
        picks = {}
        for r in saved.where(F.col("view_id") == view_id).where(F.col("field").isNotNull()).collect():
            picks.setdefault(r.field, []).append(r.member)
        kpi = reports.total_profit_kpi(star, picks).first()
        share = kpi.total_profit / grand if kpi.total_profit is not None and grand else None
        expected_totals.append((view_id, kpi.total_profit, kpi.units, share))
        for r in reports.profit_by_category(star, picks).collect():
            expected_shares.append((view_id, r.category, r.total_profit, r.profit_share))
    got = views.saved_view_totals(star, saved).select("view_id", "total_profit", "units", "profit_share")
    assert approx_rows(got.collect(), 4) == approx_rows(expected_totals, 4)
    got = views.saved_view_category_shares(star, saved)
    assert approx_rows(got.collect(), 4) == approx_rows(expected_shares, 4)
