"""A seven-sale star whose every total can be checked by hand.

Products: 10 Kettle (Kitchen, cost 6, price 10), 15 Mug (Kitchen, 1, 3), 20 Lamp
(Lighting, 15, 25), 30 Desk (Furniture, 50, 80).  Customers 1 Ada, 2 Bo, 3 Ada (a
namesake).  Locations 1 France/Paris, 2 Japan/Osaka, 3 France/Lyon.  Every sale
has promotion 1 and shipping 1, which do not enter profit, and a review keyed
like the sale.  Sales 1, 2, 4, 5 arrive in the first delivery, 3, 6, 7 later.
Names, e-mail addresses and phone numbers are made up for the test.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from conftest import approx_rows, cell, raw_frame, sale
from salestar.plans import jobs, reports
from salestar.plans import star as st
from salestar.sources.tables import TableStore, new_run_folder

PRODUCTS = {10: ("Kettle", "Kitchen", 6.0, 10.0), 15: ("Mug", "Kitchen", 1.0, 3.0),
            20: ("Lamp", "Lighting", 15.0, 25.0), 30: ("Desk", "Furniture", 50.0, 80.0)}
CUSTOMERS = {1: "Ada", 2: "Bo", 3: "Ada"}
LOCATIONS = {1: ("France", "Paris"), 2: ("Japan", "Osaka"), 3: ("France", "Lyon")}

# (delivery, sale_id, date, quantity, product, customer, location)
SALES = [
    (1, 1, "2023-03-01", 2, 10, 1, 1),
    (1, 2, "2023-12-31", 4, 20, 2, 2),
    (1, 4, "2024-01-01", 5, 10, 3, 3),
    (1, 5, "2024-02-10", 1, 20, 1, 1),
    (2, 3, "2024-02-11", 1, 10, 2, 2),
    (2, 6, "2024-02-11", 3, 15, 2, 2),
    (2, 7, "2024-03-05", 1, 30, 1, 1),
]


def golden_row(sale_id, when, qty, product, customer, location):
    name, category, unit_cost, unit_price = PRODUCTS[product]
    country, city = LOCATIONS[location]
    return sale(
        sale_id, qty, when, location, customer, product, 1, 1, sale_id,
        customer_cell=cell({"CustomerID": customer, "CustomerName": CUSTOMERS[customer],
                            "Email": f"c{customer}@example.com", "PhoneNumber": "555", "LoyaltyStatus": "Gold"}),
        location_cell=cell({"LocationID": location, "Country": country, "City": city,
                            "PostalCode": "00100", "Region": "Somewhere"}),
        product_cell=cell({"ProductID": product, "ProductName": name, "Category": category,
                           "UnitCost": unit_cost, "UnitPrice": unit_price}),
        promotion_cell=cell({"PromotionID": 1, "PromotionName": "PROMO_1", "DiscountRate": 0.1}),
        review_cell=cell({"ReviewID": sale_id, "ProductID": product, "CustomerID": customer,
                          "Rating": 5, "Comment": "fine"}),
        shipping_cell=cell({"ShippingID": 1, "Method": "Post", "Cost": 2.5}),
        payment_cell=cell({"PaymentMethod": "Card", "PaymentStatus": "Paid"}),
    )


def deliveries(spark, which):
    return raw_frame(spark, [golden_row(*s[1:]) for s in SALES if s[0] in which])


@pytest.fixture(scope="module")
def star(spark):
    return st.star_from_raw(deliveries(spark, {1, 2}))


def test_full_build_totals(star):
    row = star.fact.agg(F.count("*"), F.sum("total_revenue"), F.sum("total_cost"), F.sum("total_profit")).first()
    assert tuple(row) == (7, 294.0, 176.0, 118.0)


def test_profit_cost_rollup(star):
    got = star.profit_cost.select("product_id", "total_quantity", "total_revenue", "total_cost",
                                  "total_profit").collect()
    assert approx_rows(got) == approx_rows([(10, 8, 80.0, 48.0, 32.0), (15, 3, 9.0, 3.0, 6.0),
                                            (20, 5, 125.0, 75.0, 50.0), (30, 1, 80.0, 50.0, 30.0)])


def test_order_kpi(star):
    rows = reports.order_kpi(star).collect()
    assert [(r.month.month, r.units) for r in rows] == [(1, 5), (2, 5), (3, 1)]
    head = rows[0]
    assert (head.latest_year, head.latest_year_units, head.previous_year_units) == (2024, 11, 6)
    assert head.pct_change_units == pytest.approx(5 / 6)
    assert head.pct_change_units_positive == pytest.approx(5 / 6)
    assert head.pct_change_units_negative == 0.0


def test_profit_kpi(star):
    rows = reports.profit_kpi(star).collect()
    assert [(r.month.month, r.total_profit) for r in rows] == [(1, 20.0), (2, 20.0), (3, 30.0)]
    assert (rows[0].latest_year_profit, rows[0].previous_year_profit) == (70.0, 48.0)
    assert rows[0].pct_change_profit == pytest.approx(22 / 48)


def test_profit_by_customer_merges_namesakes(star):
    got = [tuple(r) for r in reports.profit_by_customer(star).collect()]
    assert [(n, p) for n, p, _ in got] == [("Ada", 68.0), ("Bo", 50.0)]
    assert got[0][2] == pytest.approx(68 / 118)


def test_profit_by_location_is_by_country(star):
    got = [(r.country, r.total_profit) for r in reports.profit_by_location(star).collect()]
    assert got == [("France", 68.0), ("Japan", 50.0)]


def test_profit_by_category_sorted_with_shares(star):
    got = [tuple(r) for r in reports.profit_by_category(star).collect()]
    assert [(c, p) for c, p, _ in got] == [("Lighting", 50.0), ("Kitchen", 38.0), ("Furniture", 30.0)]
    assert [s for _, _, s in got] == pytest.approx([50 / 118, 38 / 118, 30 / 118])


def test_filtered_shares_keep_the_unfiltered_denominator(star):
    got = [tuple(r) for r in reports.profit_by_category(star, {"country": ["Japan"]}).collect()]
    assert [(c, p) for c, p, _ in got] == [("Lighting", 40.0), ("Kitchen", 10.0)]
    assert [s for _, _, s in got] == pytest.approx([40 / 118, 10 / 118])


def test_profit_by_product_plots_profit(star):
    got = [(r.product_name, r.total_profit) for r in reports.profit_by_product(star).collect()]
    assert got == [("Lamp", 50.0), ("Kettle", 32.0), ("Desk", 30.0), ("Mug", 6.0)]


def test_trend_line(star):
    line = reports.profit_trend_line(star).first()
    assert line.points == 6
    assert line.slope == pytest.approx(0.035472, abs=1e-6)
    assert line.intercept == pytest.approx(-678.986976, abs=1e-5)
    assert line.r_squared == pytest.approx(0.144187, abs=1e-6)
    daily = reports.profit_over_time(star).collect()
    assert len(daily) == 6
    x = (daily[0].day - date(1970, 1, 1)).days
    assert daily[0].trend_profit == pytest.approx(line.intercept + line.slope * x, abs=1e-6)


def test_selection_on_own_sheet_is_ignored(star):
    selections = {"customer_name": ["Ada"]}
    own = reports.cross_filters(None, selections, "customer_name")
    assert [(r.customer_name, r.total_profit) for r in reports.profit_by_customer(star, own).collect()] == [
        ("Ada", 68.0), ("Bo", 50.0)]
    other = reports.cross_filters(None, selections, None)
    assert reports.total_profit_kpi(star, other).first().total_profit == 68.0


def test_dashboard_under_a_filter_and_a_selection(star):
    sheets = reports.sales_overview(star, {"category": ["Kitchen"]}, {"customer_name": ["Ada"]})
    got = {}
    for r in reports.sales_overview_long(sheets).collect():
        got.setdefault(r.sheet, []).append((r.label or r.period, r.value))
    # Kitchen sales: 1 and 4 by Ada (8 and 20), 3 and 6 by Bo (4 and 6).
    assert got == {
        "order_kpi": [(date(2024, 1, 1), 5.0)], "profit_kpi": [(date(2024, 1, 1), 20.0)],
        "profit_by_customer": [("Ada", 28.0), ("Bo", 10.0)],  # ignores its own selection
        "profit_by_location": [("France", 28.0)], "profit_by_category": [("Kitchen", 28.0)],
        "profit_over_time": [(date(2023, 3, 1), 8.0), (date(2024, 1, 1), 20.0)],
        "total_profit_kpi": [(None, 28.0)], "profit_by_product": [("Kettle", 28.0)]}


def test_time_grains_and_yearly_changes(star):
    ends = {r.series: tuple(r)[1:] for r in reports.kpi_series_endpoints(star).collect()}
    assert ends == {"units": (date(2024, 1, 1), 5.0, date(2024, 3, 1), 1.0),
                    "profit": (date(2024, 1, 1), 20.0, date(2024, 3, 1), 30.0)}
    periods = [tuple(r) for r in reports.profit_by_period(star, grains=("quarter", "year")).collect()]
    assert approx_rows(periods) == approx_rows([
        ("quarter", date(2023, 1, 1), 8.0), ("quarter", date(2023, 10, 1), 40.0), ("quarter", date(2024, 1, 1), 70.0),
        ("year", date(2023, 1, 1), 48.0), ("year", date(2024, 1, 1), 70.0)])
    assert approx_rows(reports.yoy_profit_by_country(star).collect()) == approx_rows([
        ("France", 60.0, 8.0, 6.5), ("Japan", 10.0, 40.0, -0.75)])


def test_geography_adds_up(star):
    assert approx_rows(reports.geo_drilldown(star).collect()) == approx_rows([
        (0, "France", "Paris", 48.0), (0, "France", "Lyon", 20.0), (0, "Japan", "Osaka", 50.0),
        (1, "France", None, 68.0), (1, "Japan", None, 50.0), (2, None, None, 118.0)])


def test_kpi_headline_ignores_filters(star):
    rows = reports.order_kpi(star, {"country": ["Japan"]}).collect()
    assert [(r.month.month, r.units) for r in rows] == [(2, 4)]
    assert (rows[0].latest_year_units, rows[0].previous_year_units) == (11, 6)


def test_incremental_refresh_skips_late_keys_and_unknown_products(spark):
    store = TableStore(spark, new_run_folder(spark, "golden"))
    st.build_star(deliveries(spark, {1}), store)
    star = st.refresh_star(deliveries(spark, {2}), store)
    ids = sorted(r.sale_id for r in star.fact.select("sale_id").collect())
    assert ids == [1, 2, 4, 5, 7]
    assert star.fact.agg(F.sum("total_profit")).first()[0] == 108.0
    # Product 15 is new but below the stored mark (20), so it never enters.
    assert sorted(r.product_id for r in star.product.collect()) == [10, 20, 30]


def test_rebuild_takes_in_everything(spark):
    store = TableStore(spark, new_run_folder(spark, "golden-rebuild"))
    st.build_star(deliveries(spark, {1}), store)
    st.refresh_star(deliveries(spark, {2}), store)
    star = st.rebuild_star([deliveries(spark, {1}), deliveries(spark, {2})], store)
    assert star.fact.count() == 7
    assert star.fact.agg(F.sum("total_profit")).first()[0] == 118.0


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The first delivery, with two sales of no known product, and the second one, which also corrects sale 2."""
    path = str(tmp_path_factory.mktemp("sales"))
    odd = [sale(8, 1, "2024-01-05", 1, 1, None), sale(9, 1, "2024-01-05", 1, 1, 99)]
    deliveries(spark, {1}).unionByName(raw_frame(spark, odd)).write.parquet(f"{path}/raw_sales.parquet")
    correction = raw_frame(spark, [golden_row(2, "2023-12-31", 9, 20, 2, 2)])
    later = deliveries(spark, {2}).unionByName(correction).withColumn("batch_no", F.lit(1))
    later.write.parquet(f"{path}/raw_sales_increment.parquet")
    return path


def test_sales_that_drop_out(spark, folder):
    when = datetime(2024, 1, 5)
    assert approx_rows(jobs.sales_without_product(spark, folder).collect()) == approx_rows(
        [(8, None, 1, when, "null_product"), (9, 99, 1, when, "unknown_product")])
    skipped = jobs.late_sales_skipped(spark, folder).select("sale_id", "quantity", "kind").collect()
    assert approx_rows(skipped) == [(2, 9, "correction"), (3, 1, "late")]


def test_difference_between_a_rebuild_and_increments(spark, folder):
    assert approx_rows(jobs.full_vs_incremental_diff(spark, folder).collect()) == [
        (2, 2, 1, 130.0, 40.0), (3, 1, 0, 4.0, None), (6, 1, 0, 6.0, None)]


def test_merge_by_key_takes_corrections_and_late_sales(spark, folder):
    fact = jobs.fact_sales_upsert(spark, folder)
    assert sorted((r.sale_id, r.quantity) for r in fact.collect()) == [
        (1, 2), (2, 9), (3, 1), (4, 5), (5, 1), (6, 3), (7, 1)]
    assert fact.agg(F.sum("total_profit")).first()[0] == 168.0
    assert {r.table_name: (r.rows, r.rejected_keys) for r in jobs.upsert_star_by_key(spark, folder).collect()} == {
        "dim_customer": (3, 0), "dim_location": (3, 0), "dim_product": (4, 0), "dim_promotion": (1, 0),
        "dim_review": (7, 0), "dim_shipping": (1, 0), "fact_sales": (7, 0), "dim_profit_cost": (4, 0)}


@pytest.mark.parametrize("returned", [False, True])
def test_refresh_waits_for_a_clean_star(spark, returned):
    store = TableStore(spark, new_run_folder(spark, "golden-gated"))
    first = deliveries(spark, {1})
    if returned:
        first = first.where("sale_id != 5").unionByName(raw_frame(spark, [golden_row(5, "2024-02-10", -1, 20, 1, 1)]))
    st.build_star(first, store)
    star, refreshed, failing = st.gated_refresh(deliveries(spark, {2}), store)
    assert refreshed is not returned
    assert [r.check_name for r in failing] == (["non_negative_quantity"] if returned else [])
    assert sorted(r.sale_id for r in star.fact.collect()) == ([1, 2, 4, 5] if returned else [1, 2, 4, 5, 7])


def test_wide_rows_carry_every_label(star):
    rows = reports.star_join_wide(star).where("sale_id = 2").collect()
    assert len(rows) == 1
    assert {"Bo", "Japan", "Lamp", "Lighting", "PROMO_1", "Post", 5, 40.0} <= set(rows[0].asDict().values())


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_wide_rows_need_no_sorted_sales(spark, star, broadcast_rows):
    """Sales of one key, or without one, may be most of the table; sorting them would take the memory of one task."""
    wide = reports.star_join_wide(star, broadcast_rows)
    joins = [line for line in wide._jdf.queryExecution().executedPlan().toString().splitlines() if "LeftOuter" in line]
    assert len(joins) == 6 and all(("ShuffledHashJoin" if broadcast_rows == 0 else "BroadcastHashJoin") in line for line in joins)
    want = star.fact.select("sale_id", "quantity", "sale_date", "total_profit", *[key for _, key, _ in reports.WIDE_LABELS])
    for table, key, cols in reports.WIDE_LABELS:
        want = want.join(star[table].select(key, *[F.col(src).alias(dst) for src, dst in cols]).distinct(), key, "left")
    assert approx_rows(wide.collect()) == approx_rows(want.select(*wide.columns).collect())


def test_dashboard_reads_the_sales_once_and_equals_the_single_sheets(spark, star, tmp_path):
    """Every sheet of the dashboard equals the same report under its own filters."""
    filters, selections = {"category": ["Kitchen", None], "kpi_month": ["2024-01", "2023-03"]}, {"country": ["France"], "category": ["Kitchen"]}
    states = {sheet: reports.cross_filters(filters, selections, field) for sheet, field in reports.SHEET_SELECTION_FIELD.items()}
    star.fact.write.parquet(str(tmp_path / "fact"))
    star = st.Star({**star, st.FACT: spark.read.parquet(str(tmp_path / "fact"))})
    plan = reports.overview_totals(star, states)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    for sheet, got in reports.sales_overview(star, filters, selections).items():
        want = getattr(reports, sheet)(star, states[sheet])
        assert got.columns == want.columns and approx_rows(got.collect()) == approx_rows(want.collect()), sheet


def test_filters_offer_every_member(star):
    assert approx_rows(reports.filter_domain(star).collect()) == approx_rows(
        [("category", m) for m in ("Kitchen", "Lighting", "Furniture")] + [("country", m) for m in ("France", "Japan")]
        + [("customer_name", m) for m in ("Ada", "Bo")] + [("product_name", m) for m in ("Kettle", "Mug", "Lamp", "Desk")])


def test_customers_come_back_by_cohort(star):
    march, december, january = date(2023, 3, 1), date(2023, 12, 1), date(2024, 1, 1)
    assert [tuple(r) for r in reports.cohort_retention(star).collect()] == [
        (march, 0, 1, 1, 1.0, 8.0), (march, 11, 1, 1, 1.0, 10.0), (march, 12, 1, 1, 1.0, 30.0),
        (december, 0, 1, 1, 1.0, 40.0), (december, 2, 1, 1, 1.0, 10.0), (january, 0, 1, 1, 1.0, 20.0)]


def test_forecast_follows_the_monthly_trend(star):
    # Months 638, 647, 648, 649 and 650 since 1970 bring 8, 40, 20, 20 and 30: slope 148.8 / 93.2 through (646.4, 23.6).
    rows = reports.profit_forecast(star, horizon_months=2).collect()
    assert [r.total_profit for r in rows] == [8.0, 40.0, 20.0, 20.0, 30.0, None, None]
    assert [(r.month, round(r.forecast_profit, 4)) for r in rows if r.is_forecast] == [
        (date(2024, 4, 1), 30.9442), (date(2024, 5, 1), 32.5408)]
