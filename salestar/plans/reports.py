"""Dashboard sheets and the analyses around them, as lazy DataFrames over a star.

Conventions shared by every report:

* A fact row takes a dimension label through a left join to the distinct
  (key, label) pairs (see ``salestar.operators.labels``); facts are always
  aggregated by the key before that join.
* Money totals are exact decimal sums returned as doubles; unit totals are bigint.
* Table-wide figures (the grand total behind a share, the latest year ``Y``) are
  computed over the *unfiltered* fact and enter a plan as scalar subqueries, so
  filtered shares need not add up to 1 and KPI headlines ignore the filters.
* Shared filters keep a fact row once if any label of its key is selected
  (semi joins, never a row-multiplying join).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestar.functions.measures import (
    days_since_epoch, euro_label, exact_sum, pct_change, pct_change_negative, pct_change_positive,
    percent_label, sale_day, sale_month, sale_year, share, to_double,
)
from salestar.operators.labels import (
    aggregate_by, attach_labels, attach_one_row, filter_by_label, flag_by_label, is_member, order_by_measure, resum_by,
    totals_by_label,
)
from salestar.operators.trend import linear_trend
from salestar.plans.star import Star, run_concurrently
from salestar.sources.tables import TableStore, new_run_folder, shared_folder

# Shared dashboard filters: field -> (dimension table, key, label column).
LABEL_FIELDS = {
    "category": ("dim_product", "product_id", "category"),
    "product_name": ("dim_product", "product_id", "product_name"),
    "country": ("dim_location", "location_id", "country"),
    "customer_name": ("dim_customer", "customer_id", "customer_name"),
}
# The KPI month selection, matched against the sale month as text.
MONTH_FIELD = "kpi_month"
MONTH_FORMAT = "yyyy-MM"

# Members per field, or (field, members) pairs where one field can have several filters.
Filters = Mapping[str, Sequence[str | None]] | Sequence[tuple[str, Sequence[str | None]]]


def filter_pairs(filters: Filters | None) -> list[tuple[str, Sequence[str | None]]]:
    return list(filters.items() if isinstance(filters, Mapping) else filters or ())


def kpi_month(ts: Column | str = "sale_date") -> Column:
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, MONTH_FORMAT)


# --- filters ----------------------------------------------------------------

def filter_fact(star: Star, filters: Filters | None = None) -> DataFrame:
    """Fact rows passing every one of ``filters`` (members ORed, filters ANDed)."""
    fact = star.fact
    for field, members in filter_pairs(filters):
        members = list(dict.fromkeys(members))
        if field == MONTH_FIELD:
            fact = fact.where(is_member(kpi_month(), members))
        else:
            table, key, label = LABEL_FIELDS[field]
            fact = filter_by_label(fact, star[table], key, label, members)
    return fact


def cross_filters(filters: Filters | None, selections: Filters | None, own_field: str | None) -> Filters:
    """Shared filters plus the selections made on other sheets (a sheet ignores its own).

    A dropdown and a selection on one field stay two filters: a row must pass both, and
    one whose key has several labels may do so by different ones.
    """
    return filter_pairs(filters) + [(f, members) for f, members in filter_pairs(selections) if f != own_field]


# --- totals -------------------------------------------------------------------

def grand_profit(star: Star) -> Column:
    """Unfiltered total profit of the star (exact), as a scalar subquery."""
    return star.fact.agg(exact_sum("total_profit").alias("p")).scalar()


def total_profit_kpi(star: Star, filters: Filters | None = None) -> DataFrame:
    """One row: total_profit and units over the (filtered) fact."""
    fact = filter_fact(star, filters)
    return fact.agg(to_double(exact_sum("total_profit")).alias("total_profit"),
                    F.sum("quantity").cast("bigint").alias("units"))


def profit_by_label(star: Star, table: str, key: str, label: str,
                    filters: Filters | None = None, ordered: bool = True) -> DataFrame:
    """Profit per label with its share of the unfiltered total, largest first."""
    per_key = aggregate_by(filter_fact(star, filters), [key], {"total_profit": F.col("total_profit")}, exact=["total_profit"])
    out = _profit_shares(per_key, star[table], key, label, grand_profit(star))
    return order_by_measure(out, "total_profit", label) if ordered else out


def _profit_shares(per_key: DataFrame, dim: DataFrame, key: str, label: str, grand: Column) -> DataFrame:
    """Profit per label, from exact profit per key, with its share of the ``grand`` total."""
    totals = resum_by(attach_labels(per_key, dim, key, [label]), [label], ["total_profit"])
    return totals.select(label, to_double("total_profit").alias("total_profit"),
                         share("total_profit", grand).alias("profit_share"))


def profit_by_customer(star: Star, filters: Filters | None = None) -> DataFrame:
    return profit_by_label(star, "dim_customer", "customer_id", "customer_name", filters)


def profit_by_location(star: Star, filters: Filters | None = None) -> DataFrame:
    """Profit by the country of the selling store."""
    return profit_by_label(star, "dim_location", "location_id", "country", filters)


def profit_by_category(star: Star, filters: Filters | None = None) -> DataFrame:
    return profit_by_label(star, "dim_product", "product_id", "category", filters)


def profit_by_product(star: Star, filters: Filters | None = None) -> DataFrame:
    """The 'revenue by products' sheet, which plots profit by product name."""
    return profit_by_label(star, "dim_product", "product_id", "product_name", filters)


def profit_by_promotion(star: Star, filters: Filters | None = None) -> DataFrame:
    return profit_by_label(star, "dim_promotion", "promotion_id", "promotion_name", filters)


def profit_by_shipping_method(star: Star, filters: Filters | None = None) -> DataFrame:
    return profit_by_label(star, "dim_shipping", "shipping_id", "method", filters)


def total_cost_by_category(star: Star, filters: Filters | None = None) -> DataFrame:
    fact = filter_fact(star, filters)
    totals = totals_by_label(fact, star.product, "product_id", ["category"],
                             {"total_cost": F.col("total_cost")}, exact=["total_cost"])
    return totals.select("category", to_double("total_cost").alias("total_cost"))


def performance_by_label(star: Star, table: str, key: str, label: str,
                         filters: Filters | None = None) -> DataFrame:
    """Units, revenue, cost, profit and margin per label, largest profit first."""
    fact = filter_fact(star, filters)
    sums = {"units": F.col("quantity"), "total_revenue": F.col("total_revenue"),
            "total_cost": F.col("total_cost"), "total_profit": F.col("total_profit")}
    totals = totals_by_label(fact, star[table], key, [label], sums,
                             exact=["total_revenue", "total_cost", "total_profit"])
    out = totals.select(
        label, F.col("units").cast("bigint").alias("units"),
        to_double("total_revenue").alias("total_revenue"), to_double("total_cost").alias("total_cost"),
        to_double("total_profit").alias("total_profit"),
        share("total_profit", "total_revenue").alias("margin"))
    return order_by_measure(out, "total_profit", label)


def category_performance(star: Star, filters: Filters | None = None) -> DataFrame:
    return performance_by_label(star, "dim_product", "product_id", "category", filters)


def product_performance(star: Star, filters: Filters | None = None) -> DataFrame:
    return performance_by_label(star, "dim_product", "product_id", "product_name", filters)


def repeat_customers(star: Star, filters: Filters | None = None) -> DataFrame:
    """Customers (by key) with more than one distinct sale, by profit."""
    fact = filter_fact(star, filters).where(F.col("customer_id").isNotNull())
    per = fact.groupBy("customer_id").agg(
        F.count_distinct("sale_id").cast("bigint").alias("sales"),
        to_double(exact_sum("total_profit")).alias("total_profit"))
    return order_by_measure(per.where(F.col("sales") > 1), "total_profit", "customer_id")


def cohort_retention(star: Star) -> DataFrame:
    """How many customers of each first-purchase month buy in that and later months, and the profit they bring.

    Customers are told apart by key.  The fact is reduced to one row per customer and month first.
    """
    dated = star.fact.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    active = dated.groupBy("customer_id", sale_month("sale_date").alias("month")).agg(exact_sum("total_profit").alias("profit"))
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    months = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    cells = active.join(first, "customer_id").groupBy("cohort_month", months).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("profit").alias("profit"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return cells.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "customers", "cohort_size", share("customers", "cohort_size").alias("retention"),
        to_double("profit").alias("total_profit")).orderBy("cohort_month", "months_since")


# --- time -------------------------------------------------------------------

def monthly_totals(fact: DataFrame) -> DataFrame:
    """Units and exact profit per month (month as its first day), dated rows only."""
    dated = fact.where(F.col("sale_date").isNotNull())
    return dated.groupBy(sale_month("sale_date").alias("month")).agg(
        F.sum("quantity").alias("units"), exact_sum("total_profit").alias("total_profit")
    ).withColumn("year", F.year("month"))


def latest_year_rows(fact: DataFrame) -> DataFrame:
    """Fact rows dated in the table-wide latest year (the "Latest Year" filter)."""
    y = fact.agg(F.max(sale_year("sale_date")).alias("_latest_year"))
    return attach_one_row(fact, y).where(sale_year("sale_date") == F.col("_latest_year")).drop("_latest_year")


def year_totals(star: Star) -> DataFrame:
    """One row of unfiltered headline figures for the latest year Y and Y-1."""
    return headline_totals(monthly_totals(star.fact))


def headline_totals(monthly: DataFrame) -> DataFrame:
    """The headline figures of ``year_totals`` from totals with their ``year``, of months or parts of them."""
    yearly = monthly.groupBy("year").agg(
        F.sum("units").alias("units"), F.sum("total_profit").alias("total_profit"))
    flagged = attach_one_row(yearly, yearly.agg(F.max("year").alias("y")))
    latest, previous = F.col("year") == F.col("y"), F.col("year") == F.col("y") - 1
    return flagged.agg(
        F.max("y").cast("int").alias("latest_year"),
        F.sum(F.when(latest, F.col("units"))).cast("bigint").alias("latest_year_units"),
        F.sum(F.when(previous, F.col("units"))).cast("bigint").alias("previous_year_units"),
        to_double(F.sum(F.when(latest, F.col("total_profit")))).alias("latest_year_profit"),
        to_double(F.sum(F.when(previous, F.col("total_profit")))).alias("previous_year_profit"),
    )


def _kpi(star: Star, measure: str, filters: Filters | None) -> DataFrame:
    return _kpi_series(measure, year_totals(star), monthly_totals(filter_fact(star, filters)), bool(filters))


def _kpi_series(measure: str, headline: DataFrame, monthly: DataFrame, filtered: bool) -> DataFrame:
    """The months of the latest year beside the headline, which comes from the unfiltered sales."""
    if measure == "units":
        value = F.col("units").cast("bigint").alias("units")
        latest, previous, name = "latest_year_units", "previous_year_units", "units"
    else:
        value = to_double("total_profit").alias("total_profit")
        latest, previous, name = "latest_year_profit", "previous_year_profit", "profit"
    head = headline.select(
        "latest_year", latest, previous,
        pct_change(latest, previous).alias(f"pct_change_{name}"),
        pct_change_positive(latest, previous).alias(f"pct_change_{name}_positive"),
        pct_change_negative(latest, previous).alias(f"pct_change_{name}_negative"))
    series = attach_one_row(monthly, head).where(F.col("year") == F.col("latest_year"))
    if filtered:
        # The headline year stays global; the shown year is the latest among passing rows.
        shown = monthly.agg(F.max("year").cast("int").alias("shown_year"))
        series = attach_one_row(series, shown).withColumn("latest_year", F.col("shown_year"))
    return series.select(
        "month", value, "latest_year", latest, previous, f"pct_change_{name}",
        f"pct_change_{name}_positive", f"pct_change_{name}_negative").orderBy("month")


def order_kpi(star: Star, filters: Filters | None = None) -> DataFrame:
    """Units per month of the latest year Y, with the unfiltered year-over-year headline."""
    return _kpi(star, "units", filters)


def profit_kpi(star: Star, filters: Filters | None = None) -> DataFrame:
    """Profit per month of the latest year Y, with the unfiltered year-over-year headline."""
    return _kpi(star, "profit", filters)


def kpi_series_endpoints(star: Star, filters: Filters | None = None) -> DataFrame:
    """First and last month (by month, not value) of the two KPI series."""
    def ends(df: DataFrame, value: str, series: str) -> DataFrame:
        v = to_double(value)
        return df.agg(
            F.min("month").alias("first_month"), F.min_by(v, F.col("month")).alias("first_value"),
            F.max("month").alias("last_month"), F.max_by(v, F.col("month")).alias("last_value"),
        ).where(F.col("first_month").isNotNull()).select(
            F.lit(series).alias("series"), "first_month", "first_value", "last_month", "last_value")
    return ends(order_kpi(star, filters), "units", "units").unionByName(
        ends(profit_kpi(star, filters), "total_profit", "profit"))


def daily_profit(star: Star, filters: Filters | None = None) -> DataFrame:
    """Profit per calendar day holding sales (exact, NULL if no value)."""
    fact = filter_fact(star, filters).where(F.col("sale_date").isNotNull())
    return fact.groupBy(sale_day("sale_date").alias("day")).agg(
        to_double(exact_sum("total_profit")).alias("total_profit"))


def profit_trend_line(star: Star, filters: Filters | None = None) -> DataFrame:
    """Least-squares line through daily profit, x in days since 1970-01-01."""
    points = daily_profit(star, filters).where(F.col("total_profit").isNotNull()).select(
        days_since_epoch("day").alias("x"), F.col("total_profit").alias("y"))
    return linear_trend(points, "x", "y")


def profit_over_time(star: Star, filters: Filters | None = None) -> DataFrame:
    """Daily profit with the fitted trend value of each day."""
    return _with_trend(daily_profit(star, filters))


def _with_trend(daily: DataFrame) -> DataFrame:
    points = daily.where(F.col("total_profit").isNotNull()).select(
        days_since_epoch("day").alias("x"), F.col("total_profit").alias("y"))
    line = linear_trend(points, "x", "y").select("slope", "intercept")
    trend = F.col("intercept") + F.col("slope") * days_since_epoch("day").cast("double")
    return attach_one_row(daily, line).select("day", "total_profit", trend.alias("trend_profit")).orderBy("day")


def profit_seasonality(star: Star, filters: Filters | None = None) -> DataFrame:
    """Profit and units per calendar month (1-12), summed over all years."""
    fact = filter_fact(star, filters).where(F.col("sale_date").isNotNull())
    return fact.groupBy(F.month("sale_date").cast("int").alias("month_of_year")).agg(
        to_double(exact_sum("total_profit")).alias("total_profit"),
        F.sum("quantity").cast("bigint").alias("units")).orderBy("month_of_year")


def profit_by_period(star: Star, filters: Filters | None = None,
                     grains: Sequence[str] = ("week", "quarter", "year")) -> DataFrame:
    """Profit per week (from Monday), quarter and year; days are rolled up from one scan."""
    fact = filter_fact(star, filters).where(F.col("sale_date").isNotNull())
    daily = fact.groupBy(sale_day("sale_date").alias("day")).agg(exact_sum("total_profit").alias("p"))
    parts = [daily.groupBy(F.trunc("day", g).alias("period_start")).agg(F.sum("p").alias("p"))
             .select(F.lit(g).alias("grain"), "period_start", to_double("p").alias("total_profit"))
             for g in grains]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profit_forecast(star: Star, horizon_months: int = 6, filters: Filters | None = None) -> DataFrame:
    """Monthly profit with a linear-trend forecast for the next ``horizon_months`` months.

    The trend is fitted by least squares on the monthly totals (x = month number);
    rows after the last observed month carry only the forecast.
    """
    monthly = monthly_totals(filter_fact(star, filters)).select(
        "month", to_double("total_profit").alias("total_profit"))
    x = F.months_between(F.col("month"), F.lit("1970-01-01").cast("date")).cast("double")
    line = linear_trend(monthly.where(F.col("total_profit").isNotNull()).select(
        x.alias("x"), F.col("total_profit").alias("y")), "x", "y")
    last = monthly.agg(F.max("month").alias("last"))
    future = last.where(F.col("last").isNotNull()).select(F.explode(F.sequence(
        F.add_months("last", 1), F.add_months("last", horizon_months), F.expr("INTERVAL 1 MONTH"))
    ).alias("month")).select("month", F.lit(None).cast("double").alias("total_profit"))
    both = monthly.withColumn("is_forecast", F.lit(False)).unionByName(
        future.withColumn("is_forecast", F.lit(True)))
    fitted = attach_one_row(both, line.select("slope", "intercept"))
    return fitted.select("month", "total_profit", (F.col("intercept") + F.col("slope") * x).alias("forecast_profit"),
                         "is_forecast").orderBy("month")


# --- year over year by label ---------------------------------------------------

def yoy_profit_by_label(star: Star, table: str, key: str, label: str,
                        filters: Filters | None = None) -> DataFrame:
    """Latest- and previous-year profit per label; the years come from the unfiltered fact."""
    y = star.fact.agg(F.max(sale_year("sale_date")).alias("y"))
    fact = filter_fact(star, filters)
    per = fact.groupBy(key, sale_year("sale_date").alias("year")).agg(exact_sum("total_profit").alias("p"))
    labelled = attach_one_row(attach_labels(per, star[table], key, [label]), y).select(
        label, "p", (F.col("year") == F.col("y")).alias("is_latest"),
        (F.col("year") == F.col("y") - 1).alias("is_previous"))
    out = labelled.groupBy(label).agg(
        to_double(F.sum(F.when(F.col("is_latest"), F.col("p")))).alias("latest_year_profit"),
        to_double(F.sum(F.when(F.col("is_previous"), F.col("p")))).alias("previous_year_profit"))
    return out.select(label, "latest_year_profit", "previous_year_profit",
                      pct_change("latest_year_profit", "previous_year_profit").alias("pct_change_profit"))


def latest_year_profit_by_category(star: Star, filters: Filters | None = None) -> DataFrame:
    return yoy_profit_by_label(star, "dim_product", "product_id", "category", filters)


def yoy_profit_by_country(star: Star, filters: Filters | None = None) -> DataFrame:
    return yoy_profit_by_label(star, "dim_location", "location_id", "country", filters)


# --- reviews and reconciliation -----------------------------------------------

RATING_RANGE = (1, 5)  # ratings on the five-star scale; anything else is out of range


def review_rating_by_product(star: Star) -> DataFrame:
    """Per product name: reviews, in-range ratings, their average, and out-of-range ratings.

    A review counts once per distinct (review_id, product_id, rating) row of the
    review dimension and takes the product name through the reviewed product_id.
    """
    low, high = RATING_RANGE
    reviews = star.review.where(F.col("review_id").isNotNull()).select(
        "review_id", "product_id", "rating").distinct()
    per_product = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("rating").between(low, high)).alias("rated"),
        F.sum(F.when(F.col("rating").between(low, high), F.col("rating"))).alias("rating_sum"),
        F.count_if(F.col("rating").isNotNull() & ~F.col("rating").between(low, high)).alias("out_of_range"))
    labelled = attach_labels(per_product, star.product, "product_id", ["product_name"])
    out = labelled.groupBy("product_name").agg(
        F.sum("reviews").cast("bigint").alias("reviews"), F.sum("rated").cast("bigint").alias("rated_reviews"),
        F.try_divide(F.sum("rating_sum").cast("double"), F.sum("rated").cast("double")).alias("avg_rating"),
        F.sum("out_of_range").cast("bigint").alias("out_of_range_ratings"))
    return out.orderBy(F.col("reviews").desc(), F.col("product_name").asc_nulls_last())


def profit_cost_reconciliation(star: Star) -> DataFrame:
    """Per product: units and profit in the fact against the per-product rollup.

    The rollup prices each product version with its own units, so a product with
    several versions is counted once per version; ``rollup_rows`` shows the fan-out
    and ``profit_gap`` what it adds.  Products whose figures agree are left out.
    """
    fact = star.fact.groupBy("product_id").agg(
        F.sum("quantity").alias("fact_units"), exact_sum("total_profit").alias("fact_profit"))
    rollup = star.profit_cost.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rollup_rows"), F.sum("total_quantity").alias("rollup_units"),
        exact_sum("total_profit").alias("rollup_profit"))
    j = fact.join(rollup, "product_id", "full")
    gap = F.coalesce(F.col("rollup_profit"), F.lit(0)) - F.coalesce(F.col("fact_profit"), F.lit(0))
    differs = ~F.col("fact_units").eqNullSafe(F.col("rollup_units")) | ~F.col("fact_profit").eqNullSafe(
        F.col("rollup_profit"))
    return j.where(differs).select(
        "product_id", F.coalesce("rollup_rows", F.lit(0)).cast("bigint").alias("rollup_rows"),
        F.col("fact_units").cast("bigint").alias("fact_units"), F.col("rollup_units").cast("bigint"),
        to_double("fact_profit").alias("fact_profit"), to_double("rollup_profit").alias("rollup_profit"),
        to_double(gap).alias("profit_gap"))


def discount_and_shipping_exposure(star: Star, filters: Filters | None = None) -> DataFrame:
    """Per promotion name: what the profit measure leaves out, and profit net of it.

    Profit is list price minus unit cost; the promotion's discount and the shipping
    cost are not in it.  Per label: sales (fact rows), total_revenue, discount_amount
    (revenue times the promotion version's discount rate; a missing rate counts as
    no discount), shipping_cost (one cost per sale: the average of the distinct
    costs recorded for its shipping option, 0 if none), total_profit and
    net_profit.  A sale counts once under each distinct (name, rate) version of its
    promotion, and under a NULL name when it has none.
    """
    fact = filter_fact(star, filters)
    per = fact.groupBy("promotion_id", "shipping_id").agg(
        F.count(F.lit(1)).alias("sales"), exact_sum("total_revenue").alias("revenue"),
        exact_sum("total_profit").alias("profit"))
    shipping = star.shipping.where(F.col("shipping_id").isNotNull()).select("shipping_id", "cost").distinct() \
        .groupBy("shipping_id").agg(F.avg("cost").alias("unit_shipping"))
    versions = star.promotion.select("promotion_id", "promotion_name", "discount_rate").distinct()
    joined = per.join(shipping, "shipping_id", "left").join(versions, "promotion_id", "left")
    discount = F.col("revenue").cast("double") * F.coalesce(F.col("discount_rate"), F.lit(0.0))
    ship = F.col("sales") * F.coalesce(F.col("unit_shipping"), F.lit(0.0))
    out = joined.groupBy("promotion_name").agg(
        F.sum("sales").cast("bigint").alias("sales"), F.sum("revenue").alias("revenue"),
        F.sum(discount.cast("decimal(24,6)")).alias("discount"), F.sum(ship.cast("decimal(24,6)")).alias("ship"),
        F.sum("profit").alias("profit"))
    return order_by_measure(out.select(
        "promotion_name", "sales", to_double("revenue").alias("total_revenue"),
        to_double("discount").alias("discount_amount"), to_double("ship").alias("shipping_cost"),
        to_double("profit").alias("total_profit"),
        to_double(F.col("profit") - F.col("discount") - F.col("ship")).alias("net_profit")),
        "net_profit", "promotion_name")


# --- hierarchy and filter domains ---------------------------------------------

def geo_drilldown(star: Star, filters: Filters | None = None) -> DataFrame:
    """Profit by (country, city), country subtotals (level 1) and the grand total (level 2)."""
    fact = filter_fact(star, filters)
    per = aggregate_by(fact, ["location_id"], {"p": F.col("total_profit")}, exact=["p"])
    labelled = attach_labels(per, star.location, "location_id", ["country", "city"])
    rolled = labelled.rollup("country", "city").agg(F.sum("p").alias("p"), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "country", "city", to_double("p").alias("total_profit"))


def filter_domain(star: Star) -> DataFrame:
    """Members each shared filter offers (exact values; NULL is a member)."""
    parts = [star[table].select(F.lit(field).alias("field"), F.col(label).alias("member")).distinct()
             for field, (table, _, label) in LABEL_FIELDS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- wide join and formatted labels -----------------------------------------

WIDE_LABELS = (
    ("dim_customer", "customer_id", (("customer_name", "customer_name"), ("loyalty_status", "loyalty_status"))),
    ("dim_location", "location_id", (("country", "country"), ("city", "city"))),
    ("dim_product", "product_id", (("product_name", "product_name"), ("category", "category"))),
    ("dim_promotion", "promotion_id", (("promotion_name", "promotion_name"), ("discount_rate", "discount_rate"))),
    ("dim_review", "review_id", (("rating", "rating"),)),
    ("dim_shipping", "shipping_id", (("method", "shipping_method"), ("cost", "shipping_cost"))),
)


# Most label rows (a key and a few short texts, about 100 bytes each) that are sent to every task.
BROADCAST_LABEL_ROWS = 500_000


def star_join_wide(star: Star, broadcast_rows: int = BROADCAST_LABEL_ROWS) -> DataFrame:
    """Every fact row left-joined to the distinct label rows of all six dimensions.

    The label rows are stored and counted first.  Up to ``broadcast_rows`` of them go to every task.  More are hashed by
    key, and the sales pass by unsorted, so that the many sales of one key take no memory.  Sales without a key are dealt
    out evenly.  These joins come first, while the rows are narrow.
    """
    spark = star.fact.sparkSession
    store = TableStore(spark, new_run_folder(spark, "wide_labels"))

    def stored_labels(table: str, key: str, cols: tuple[tuple[str, str], ...]) -> tuple[int, str, DataFrame]:
        known = star[table].where(F.col(key).isNotNull())
        labels = known.select(key, *[F.col(src).alias(dst) for src, dst in cols]).distinct()
        labels = store.replace(table, labels.withColumn("spread", F.lit(0).cast("bigint")))
        return labels.count(), key, labels

    out = star.fact.select("sale_id", "quantity", "sale_date", "total_profit",
                           *[key for _, key, _ in WIDE_LABELS])
    sides = run_concurrently([(lambda spec=spec: stored_labels(*spec)) for spec in WIDE_LABELS])
    for rows, key, labels in sorted(sides, key=lambda side: -side[0]):
        if rows <= broadcast_rows:
            out = out.join(F.broadcast(labels.drop("spread")), key, "left")
        else:
            spread = F.when(F.col(key).isNull(), F.xxhash64("sale_id")).otherwise(F.lit(0))
            out = out.withColumn("spread", spread).join(labels.hint("shuffle_hash"), [key, "spread"], "left").drop("spread")
    return out.select("sale_id", "quantity", "sale_date", "total_profit",
                      *[dst for _, _, cols in WIDE_LABELS for _, dst in cols])


def formatted_kpi_labels(star: Star) -> DataFrame:
    """Headline measures with their dashboard labels (euro amounts and percentages)."""
    total = star.fact.agg(to_double(exact_sum("total_profit")).alias("total_profit"))
    row = attach_one_row(year_totals(star), total).select(
        "total_profit", "latest_year_profit", "previous_year_profit",
        pct_change("latest_year_profit", "previous_year_profit").alias("pct_change_profit"),
        pct_change("latest_year_units", "previous_year_units").alias("pct_change_units"))
    long = row.unpivot([], ["total_profit", "latest_year_profit", "previous_year_profit",
                            "pct_change_profit", "pct_change_units"], "measure", "value")
    is_pct = F.col("measure").startswith("pct_")
    return long.select("measure", "value",
                       F.when(is_pct, percent_label("value")).otherwise(euro_label("value")).alias("label"))


# --- the dashboard --------------------------------------------------------------

# Sheets of the sales overview and the field a selection on that sheet sets.
SHEET_SELECTION_FIELD = {
    "order_kpi": MONTH_FIELD,
    "profit_kpi": MONTH_FIELD,
    "profit_by_customer": "customer_name",
    "profit_by_location": "country",
    "profit_by_category": "category",
    "profit_over_time": None,
    "total_profit_kpi": None,
    "profit_by_product": "product_name",
}


OVERVIEW_KEYS = ["day", "customer_id", "location_id", "product_id"]


def overview_totals(star: Star, states: Mapping[str, Filters]) -> DataFrame:
    """Totals of the fact per day, customer, store and product, for several filter states in one pass.

    Every sale carries a flag for each filter, so the fact is read once.  A row belongs to the key whose ``by_<key>`` is 1
    and holds ``rows_``, ``units_`` and exact ``profit_`` of the sales that pass each named state.
    """
    tests = list(dict.fromkeys((field, tuple(members)) for state in states.values() for field, members in filter_pairs(state)))
    flags = {test: f"_passes_{i}" for i, test in enumerate(tests)}
    fact = star.fact.select("customer_id", "location_id", "product_id", "quantity", "total_profit",
                            sale_day("sale_date").alias("day"), kpi_month().alias(MONTH_FIELD))
    fact = fact.withColumns({flags[t]: is_member(F.col(MONTH_FIELD), t[1]) for t in tests if t[0] == MONTH_FIELD})
    for table, key in dict.fromkeys(LABEL_FIELDS[field][:2] for field, _ in tests if field != MONTH_FIELD):
        of_key = {flags[t]: (LABEL_FIELDS[t[0]][2], t[1]) for t in tests if t[0] != MONTH_FIELD and LABEL_FIELDS[t[0]][1] == key}
        fact = flag_by_label(fact, star[table], key, of_key)
    sums = []
    for name, state in states.items():
        passes = F.lit(True)
        for field, members in filter_pairs(state):
            passes = passes & F.col(flags[field, tuple(members)])
        sums += [F.count_if(passes).alias(f"rows_{name}"), F.sum(F.when(passes, F.col("quantity"))).alias(f"units_{name}"),
                 exact_sum(F.when(passes, F.col("total_profit"))).alias(f"profit_{name}")]
    return fact.groupingSets([[key] for key in OVERVIEW_KEYS], *OVERVIEW_KEYS).agg(
        *[(1 - F.grouping(key)).alias(f"by_{key}") for key in OVERVIEW_KEYS], *sums)


def sales_overview(star: Star, filters: Filters | None = None,
                   selections: Filters | None = None) -> dict[str, DataFrame]:
    """All eight sheets under one filter state; each sheet ignores its own selection.

    The fact is read once, when this is called; the sheets come from its totals per day and key, which are stored.
    """
    states = {sheet: cross_filters(filters, selections, field) for sheet, field in SHEET_SELECTION_FIELD.items()}
    shared_folder(star.fact.sparkSession)
    totals = overview_totals(star, {**states, "all": []}).checkpoint()

    def of(sheet: str, key: str) -> DataFrame:
        return totals.where((F.col(f"by_{key}") == 1) & (F.col(f"rows_{sheet}") > 0)).select(
            key, F.col(f"units_{sheet}").alias("units"), F.col(f"profit_{sheet}").alias("total_profit"))

    def months(sheet: str) -> DataFrame:
        dated = of(sheet, "day").where(F.col("day").isNotNull())
        return resum_by(dated, [sale_month("day").alias("month")], ["units", "total_profit"]).withColumn("year", F.year("month"))

    def shares(sheet: str, key: str, label: str) -> DataFrame:
        table, grand = LABEL_FIELDS[label][0], of("all", "day").agg(F.sum("total_profit")).scalar()
        return order_by_measure(_profit_shares(of(sheet, key), star[table], key, label, grand), "total_profit", label)

    headline = headline_totals(months("all"))
    daily = of("profit_over_time", "day").where(F.col("day").isNotNull()).select("day", to_double("total_profit").alias("total_profit"))
    return {
        "order_kpi": _kpi_series("units", headline, months("order_kpi"), bool(states["order_kpi"])),
        "profit_kpi": _kpi_series("profit", headline, months("profit_kpi"), bool(states["profit_kpi"])),
        "profit_by_customer": shares("profit_by_customer", "customer_id", "customer_name"),
        "profit_by_location": shares("profit_by_location", "location_id", "country"),
        "profit_by_category": shares("profit_by_category", "product_id", "category"),
        "profit_over_time": _with_trend(daily),
        "total_profit_kpi": of("total_profit_kpi", "day").agg(to_double(F.sum("total_profit")).alias("total_profit"),
                                                              F.sum("units").cast("bigint").alias("units")),
        "profit_by_product": shares("profit_by_product", "product_id", "product_name"),
    }


def sales_overview_long(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """The sheets of ``sales_overview`` as one long table: sheet, label, period, value, share."""
    def part(sheet: str, df: DataFrame, label: Column, period: Column, value: Column, shr: Column) -> DataFrame:
        return df.select(F.lit(sheet).alias("sheet"), label.cast("string").alias("label"),
                         period.cast("date").alias("period"), to_double(value).alias("value"),
                         to_double(shr).alias("share"))
    none = F.lit(None)
    parts = [
        part("order_kpi", sheets["order_kpi"], none, F.col("month"), F.col("units"), F.col("pct_change_units")),
        part("profit_kpi", sheets["profit_kpi"], none, F.col("month"), F.col("total_profit"),
             F.col("pct_change_profit")),
        part("profit_by_customer", sheets["profit_by_customer"], F.col("customer_name"), none,
             F.col("total_profit"), F.col("profit_share")),
        part("profit_by_location", sheets["profit_by_location"], F.col("country"), none,
             F.col("total_profit"), F.col("profit_share")),
        part("profit_by_category", sheets["profit_by_category"], F.col("category"), none,
             F.col("total_profit"), F.col("profit_share")),
        part("profit_over_time", sheets["profit_over_time"], none, F.col("day"), F.col("total_profit"),
             F.col("trend_profit")),
        part("total_profit_kpi", sheets["total_profit_kpi"], none, none, F.col("total_profit"), none),
        part("profit_by_product", sheets["profit_by_product"], F.col("product_name"), none,
             F.col("total_profit"), F.col("profit_share")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


