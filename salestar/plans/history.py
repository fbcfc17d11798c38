"""Nightly loads of one kept star: a log of the runs, and monthly totals that each run adds to.

A run is logged when it is complete.  Repeated, it is skipped; stopped halfway, it is done
again, which every load of the star allows.

The monthly totals spare the yearly headlines of a live dashboard the scan of all sales.
Each part of them names the largest sale key it includes, and the next part takes the
stored sales above it.  Refreshes only append such sales, so the totals equal those of the
whole fact after every run; after a merge or a rebuild call ``restart_monthly_totals``.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salestar.functions.measures import exact_sum, pct_change, sale_month
from salestar.plans.loads import load_landed_files
from salestar.plans.reports import headline_totals
from salestar.plans.star import FACT, FACT_KEY, build_star, load_star, refresh_star, table_counts
from salestar.sources.landing import StagingArea
from salestar.sources.tables import TableStore, read_if_present

MONTHLY_TOTALS = "monthly_totals"
STAGED = "staged_sales"


class RunLog:
    """What each numbered run reported when it was complete, kept as a table of the store."""

    def __init__(self, store: TableStore, name: str):
        self.store = store
        self.path = store.path(name)

    def run(self, number: int, load: Callable[[], object], report: Callable[[], DataFrame]) -> None:
        """Run ``load`` and log the rows of ``report``, unless this run is logged."""
        logged = read_if_present(self.store.spark, self.path)
        if logged is None or logged.where(F.col("run_no") == number).isEmpty():
            load()
            report().coalesce(1).write.mode("overwrite").parquet(posixpath.join(self.path, f"run_no={number}"))

    def rows(self) -> DataFrame:
        """Everything logged, with its ``run_no``."""
        return self.store.spark.read.parquet(self.path)


# --- monthly totals -------------------------------------------------------------

def _totals(fact: DataFrame) -> DataFrame:
    dated = fact.where(F.col("sale_date").isNotNull())
    return dated.groupBy(sale_month("sale_date").alias("month")).agg(
        F.sum("quantity").alias("units"), exact_sum("total_profit").alias("total_profit"),
        F.max(FACT_KEY).alias("last_sale_id"))


def restart_monthly_totals(store: TableStore) -> None:
    """Take the monthly totals anew from the whole stored fact."""
    store.replace(MONTHLY_TOTALS, _totals(store.read(FACT)).coalesce(1))


def add_to_monthly_totals(store: TableStore) -> None:
    """Add the sales stored since the last time; only their part of the fact is read."""
    mark = store.read(MONTHLY_TOTALS).agg(F.max("last_sale_id")).first()[0]
    key = F.col(FACT_KEY)
    added = store.read(FACT).where(key.isNotNull() if mark is None else key > F.lit(mark))
    store.append(MONTHLY_TOTALS, _totals(added).coalesce(1))  # one file, so a stopped write leaves nothing


def stored_headline(store: TableStore) -> DataFrame:
    """One row: units and profit of the latest and the previous year, with their changes, from the monthly totals."""
    monthly = store.read(MONTHLY_TOTALS).select(F.year("month").alias("year"), "units", "total_profit")
    return headline_totals(monthly).select(
        "latest_year", "latest_year_units", "previous_year_units",
        pct_change("latest_year_units", "previous_year_units").alias("pct_change_units"),
        "latest_year_profit", "previous_year_profit",
        pct_change("latest_year_profit", "previous_year_profit").alias("pct_change_profit"))


# --- loads on one kept star ------------------------------------------------------

def _deliveries(increment: DataFrame, column: str) -> list[tuple[int, int, DataFrame]]:
    """Run number (from 1), delivery number and rows of each delivery, in order."""
    numbers = sorted(row[0] for row in increment.select(column).distinct().collect())
    return [(run, number, increment.where(F.col(column) == number)) for run, number in enumerate(numbers, 1)]


def load_with_headlines(raw: DataFrame, increment: DataFrame, store: TableStore, column: str = "batch_no") -> DataFrame:
    """Build the star, refresh it with each delivery, and return the yearly headlines after every run."""
    log = RunLog(store, "headline_history")

    def first() -> None:
        build_star(raw, store)
        restart_monthly_totals(store)

    def later(rows: DataFrame) -> None:
        refresh_star(rows, store)
        add_to_monthly_totals(store)

    def report(number: int | None) -> DataFrame:
        return stored_headline(store).select(F.lit(number).cast("int").alias(column), "*")

    log.run(0, first, lambda: report(None))
    for run, number, rows in _deliveries(increment, column):
        log.run(run, lambda rows=rows: later(rows), lambda number=number: report(number))
    columns = log.rows().columns
    return log.rows().select("run_no", *[c for c in columns if c != "run_no"])


def load_with_history(raw: DataFrame, increment: DataFrame, lines: DataFrame, store: TableStore,
                      column: str = "batch_no") -> DataFrame:
    """Build the star, refresh it with each delivery, load the landed files, and once more.

    Returns ``run_no``, ``table_name``, ``rows`` after the run and ``rows_added`` by it, for the star tables and the
    rows accepted from landed files.  The last run finds only files it knows.
    """
    log = RunLog(store, "load_history")

    def report() -> DataFrame:
        staged = StagingArea(store.spark, store.path("_staging")).staged()
        return table_counts(load_star(store)).unionByName(table_counts({STAGED: staged}, [STAGED]))

    log.run(0, lambda: build_star(raw, store), report)
    deliveries = _deliveries(increment, column)
    for run, _, rows in deliveries:
        log.run(run, lambda rows=rows: refresh_star(rows, store), report)
    for run in (len(deliveries) + 1, len(deliveries) + 2):
        log.run(run, lambda: load_landed_files(lines, store), report)
    earlier = F.lag("rows", 1, 0).over(Window.partitionBy("table_name").orderBy("run_no"))
    return log.rows().select("run_no", "table_name", "rows", (F.col("rows") - earlier).alias("rows_added"))
