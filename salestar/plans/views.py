"""Render every saved dashboard view in one distributed pass.

A saved view is a set of (field, member) selections: members of one field are
ORed, fields are ANDed, and a field without selections means all.  Rather than
running one filtered query per view, each product, store, customer and month is
given the list of views that select it.  Many share a list, so each different list has
a number, and a sale carries four numbers.  The fact is grouped by these, which leaves
few rows, and only those get their lists back and are matched to views.  A group passes a view that lists it once for every field the view
constrains.  No step holds a row per sale and view.  Views without selections see
the unfiltered totals, computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestar.functions.measures import as_exact, share, to_double
from salestar.operators.labels import attach_one_row, label_pairs
from salestar.plans.reports import LABEL_FIELDS, MONTH_FIELD, kpi_month
from salestar.plans.star import Star
from salestar.sources.tables import shared_folder

FILTER_KEYS = ["product_id", "location_id", "customer_id", MONTH_FIELD]

# Most selected keys (with the number of their list, 16 bytes or so) that are broadcast: about 64 MB.
BROADCAST_KEYS = 4_000_000


def view_selections(views: DataFrame) -> DataFrame:
    """Distinct selections (view, field, member); ``view`` holds the id and how many fields the view constrains."""
    chosen = views.where(F.col("field").isNotNull()).select("view_id", "field", "member").distinct()
    fields = chosen.groupBy("view_id").agg(F.count_distinct("field").alias("fields"))
    return chosen.join(fields, "view_id").select(F.struct("view_id", "fields").alias("view"), "field", "member")


def view_names(views: DataFrame) -> DataFrame:
    return views.groupBy("view_id").agg(F.min("view_name").alias("view_name"))


def selecting_views(star: Star, fact: DataFrame, selections: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The keys (``_key``) of the fact that some view selects, each with the number of its ``_list``, and the ``_views`` of each list.

    A view is listed once for each of its fields that selects the key.  The results are
    stored and counted, so that the keys are only broadcast when they are few.
    """
    keys = fact.select(key).distinct()
    if key == MONTH_FIELD:
        labelled = keys.select(F.col(key).alias("_key"), F.lit(key).alias("_field"), F.col(key).alias("_label"))
    else:
        fields = {field: (table, label) for field, (table, of, label) in LABEL_FIELDS.items() if of == key}
        table = next(iter(fields.values()))[0]
        pairs = keys.join(label_pairs(star[table], key, [label for _, label in fields.values()]), key, "left")
        labels = F.array(*[F.struct(F.lit(field).alias("_field"), F.col(label).alias("_label"))
                           for field, (_, label) in fields.items()])
        labelled = pairs.select(F.col(key).alias("_key"), F.inline(labels))
    matches = labelled.join(selections, (F.col("_field") == F.col("field")) & F.col("_label").eqNullSafe(F.col("member")))
    lists = matches.select("_key", "_field", "view").distinct().groupBy("_key").agg(
        F.array_sort(F.collect_list("view")).alias("_views"))
    shared_folder(fact.sparkSession)
    lists = lists.checkpoint()
    numbered = lists.select("_views").distinct().withColumn("_list", F.monotonically_increasing_id()).checkpoint()
    selected = lists.join(numbered, "_views").select("_key", "_list").checkpoint()
    return F.broadcast(selected) if selected.count() <= BROADCAST_KEYS else selected, numbered


def grouped_by_views(star: Star, views: DataFrame, *keys: str) -> DataFrame:
    """Profit and units of the fact by ``listed`` (the views that select a sale, once per field) and ``keys``."""
    fact = star.fact.withColumn(MONTH_FIELD, kpi_month("sale_date")).select(
        *FILTER_KEYS, as_exact("total_profit").alias("total_profit"), F.col("quantity").alias("units"))
    selections = view_selections(views)
    sales, lists = fact, {}
    for key in FILTER_KEYS:
        selected, lists[key] = selecting_views(star, fact, selections, key)
        sales = sales.join(selected.withColumnRenamed("_list", f"_list_{key}"), F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")
    groups = sales.groupBy(*[f"_list_{key}" for key in FILTER_KEYS], *keys).agg(
        F.sum("total_profit").alias("total_profit"), F.sum("units").alias("units"))
    for key, numbered in lists.items():
        groups = groups.join(numbered.withColumnsRenamed({"_list": f"_list_{key}", "_views": f"_views_{key}"}), f"_list_{key}", "left")
    listed = F.flatten(F.array_compact(F.array(*[f"_views_{key}" for key in FILTER_KEYS])))
    return groups.select(listed.alias("listed"), *keys, "total_profit", "units")


def per_view(groups: DataFrame) -> DataFrame:
    """One row per group and view that the group passes, with its ``view_id``."""
    passed = F.filter(F.array_distinct("listed"), lambda view: F.size(
        F.filter("listed", lambda entry: entry == view)) == view["fields"])
    return groups.withColumn("view", F.explode(passed)).withColumn("view_id", F.col("view.view_id"))


def unconstrained_views(views: DataFrame) -> DataFrame:
    """Views without any selection."""
    chosen = views.where(F.col("field").isNotNull()).select("view_id").distinct()
    return view_names(views).join(chosen, "view_id", "left_anti")


def saved_view_totals(star: Star, views: DataFrame) -> DataFrame:
    """Per view: total_profit, units and the share of the unfiltered total."""
    groups = grouped_by_views(star, views)
    grand = groups.agg(F.sum("total_profit").alias("grand_profit"), F.sum("units").alias("grand_units"))
    constrained = per_view(groups).groupBy("view_id").agg(
        F.sum("total_profit").alias("total_profit"), F.sum("units").alias("units"))
    free = attach_one_row(unconstrained_views(views).select("view_id"), grand).select(
        "view_id", F.col("grand_profit").alias("total_profit"), F.col("grand_units").alias("units"))
    totals = constrained.unionByName(free)
    out = attach_one_row(view_names(views).join(totals, "view_id", "left"), grand.select("grand_profit"))
    return out.select(
        F.col("view_id").cast("bigint"), "view_name", to_double("total_profit").alias("total_profit"),
        F.col("units").cast("bigint").alias("units"), share("total_profit", "grand_profit").alias("profit_share"))


def saved_view_category_shares(star: Star, views: DataFrame) -> DataFrame:
    """Per view and category label: profit of passing rows and its share of the unfiltered total."""
    per_product = grouped_by_views(star, views, "product_id")
    grand_p = per_product.agg(F.sum("total_profit")).scalar()
    categories = label_pairs(star.product, "product_id", ["category"])
    groups = per_product.join(categories, "product_id", "left").groupBy("listed", "category").agg(
        F.sum("total_profit").alias("total_profit"))
    constrained = per_view(groups).groupBy("view_id", "category").agg(F.sum("total_profit").alias("total_profit"))
    unfiltered = groups.groupBy("category").agg(F.sum("total_profit").alias("total_profit"))
    # Views without selections show the unfiltered sheet; the output is exactly
    # (categories x such views), both small aggregates.
    free = unconstrained_views(views).select("view_id").crossJoin(unfiltered)
    out = constrained.unionByName(free.select("view_id", "category", "total_profit"))
    return out.select(F.col("view_id").cast("bigint"), "category", to_double("total_profit").alias("total_profit"),
                      share("total_profit", grand_p).alias("profit_share"))
