"""The retail star schema: six dimensions, the sales fact and the per-product rollup.

Each dimension is flattened from one nested column of the staged sales, typed,
and made distinct over all its columns (a key with two attribute sets keeps both
rows; the quality checks are what flag it).  The fact prices every sale with the
product dimension through an inner equi-join on the sale's scalar product_id, so
sales of unknown products drop out and a product with two versions doubles its
sales.  ``dim_profit_cost`` aggregates units per product *before* joining prices.

Builders are pure DataFrame functions; ``build_star``, ``refresh_star``,
``upsert_star`` and ``rebuild_star`` run them in the fixed order (dimensions,
fact, rollup) against a ``TableStore``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.functions.measures import cost, profit, revenue
from salestar.operators.flatten import distinct_rows, extract_fields, flatten_nested
from salestar.operators.incremental import above_mark, split_delta, upsert_by_key
from salestar.operators.quality import quality_report
from salestar.sources.tables import RAW_COLUMNS, RAW_SALE_COLUMNS, TableStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension flattened from one nested column: (column, JSON key, kind) per field."""

    table: str
    column: str
    key: str
    fields: tuple[tuple[str, str, str], ...]

    @property
    def columns(self) -> list[str]:
        return [name for name, _, _ in self.fields]


# Nested entities of a sale, with the JSON keys as the staged cells spell them.
DIM_CUSTOMER = DimensionSpec("dim_customer", "customer", "customer_id", (
    ("customer_id", "CustomerID", "int"),
    ("customer_name", "CustomerName", "string"),
    ("email", "Email", "string"),
    ("phone_number", "PhoneNumber", "string"),
    ("loyalty_status", "LoyaltyStatus", "string"),
))
DIM_LOCATION = DimensionSpec("dim_location", "location", "location_id", (
    ("location_id", "LocationID", "int"),
    ("country", "Country", "string"),
    ("city", "City", "string"),
    ("postal_code", "PostalCode", "string"),
    ("region", "Region", "string"),
))
DIM_PRODUCT = DimensionSpec("dim_product", "product", "product_id", (
    ("product_id", "ProductID", "int"),
    ("product_name", "ProductName", "string"),
    ("category", "Category", "string"),
    ("unit_cost", "UnitCost", "float"),
    ("unit_price", "UnitPrice", "float"),
))
DIM_PROMOTION = DimensionSpec("dim_promotion", "promotion", "promotion_id", (
    ("promotion_id", "PromotionID", "int"),
    ("promotion_name", "PromotionName", "string"),
    ("discount_rate", "DiscountRate", "float"),
))
DIM_REVIEW = DimensionSpec("dim_review", "review", "review_id", (
    ("review_id", "ReviewID", "int"),
    ("product_id", "ProductID", "int"),
    ("customer_id", "CustomerID", "int"),
    ("rating", "Rating", "int"),
    ("comment", "Comment", "string"),
))
DIM_SHIPPING = DimensionSpec("dim_shipping", "shipping", "shipping_id", (
    ("shipping_id", "ShippingID", "int"),
    ("method", "Method", "string"),
    ("cost", "Cost", "float"),
))

DIMENSIONS: tuple[DimensionSpec, ...] = (
    DIM_CUSTOMER, DIM_LOCATION, DIM_PRODUCT, DIM_PROMOTION, DIM_REVIEW, DIM_SHIPPING,
)
DIMENSION_BY_TABLE = {d.table: d for d in DIMENSIONS}

FACT = "fact_sales"
PROFIT_COST = "dim_profit_cost"
FACT_KEY = "sale_id"
FACT_COLUMNS = RAW_SALE_COLUMNS + ["total_revenue", "total_cost", "total_profit"]

# Tables with a declared key, in build order, and their keys.
KEYED_TABLES = [d.table for d in DIMENSIONS] + [FACT]
TABLE_KEYS = {**{d.table: d.key for d in DIMENSIONS}, FACT: FACT_KEY}
STAR_TABLES = KEYED_TABLES + [PROFIT_COST]


# --- builders ---------------------------------------------------------------

def build_dimension(raw: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Flatten ``spec.column``, type its fields, keep the distinct rows.

    Sales of one entity carry the same cell, so each distinct cell is parsed once, not once a sale.
    """
    elements = flatten_nested(distinct_rows(raw.select(spec.column)), spec.column)
    return distinct_rows(extract_fields(elements, spec.fields))


def dim_customer(raw: DataFrame) -> DataFrame:
    return build_dimension(raw, DIM_CUSTOMER)


def dim_location(raw: DataFrame) -> DataFrame:
    return build_dimension(raw, DIM_LOCATION)


def dim_product(raw: DataFrame) -> DataFrame:
    return build_dimension(raw, DIM_PRODUCT)


def dim_promotion(raw: DataFrame) -> DataFrame:
    return build_dimension(raw, DIM_PROMOTION)


def dim_review(raw: DataFrame) -> DataFrame:
    return build_dimension(raw, DIM_REVIEW)


def dim_shipping(raw: DataFrame) -> DataFrame:
    return build_dimension(raw, DIM_SHIPPING)


def project_sales(raw: DataFrame) -> DataFrame:
    """The nine scalar sale columns."""
    return raw.select(*RAW_SALE_COLUMNS)


# Largest product dimension (rows) that is broadcast to every task of the pricing
# join: three narrow columns, about 24 bytes a row, so 4 million rows stay near 100 MB.
BROADCAST_PRODUCT_ROWS = 4_000_000


def fits_broadcast(product: DataFrame, max_rows: int = BROADCAST_PRODUCT_ROWS) -> bool:
    """True when the (stored) product dimension holds at most ``max_rows`` rows.

    Counting a stored Parquet table reads only file metadata.
    """
    return product.count() <= max_rows


def fact_sales(raw: DataFrame, product: DataFrame, broadcast: bool = False) -> DataFrame:
    """Every sale priced with the product dimension (inner join on product_id).

    With ``broadcast`` (a size the caller has checked, see ``fits_broadcast``) the
    prices are shipped to every task and the sales are never shuffled, so a house
    product in a large share of all sales costs nothing extra.  Otherwise the join
    is left to adaptive execution, which broadcasts after measuring the product
    side or splits the skewed partitions of a sort-merge join.
    """
    prices = product.select("product_id", "unit_cost", "unit_price")
    priced = project_sales(raw).join(F.broadcast(prices) if broadcast else prices, "product_id", "inner")
    return priced.select(
        *RAW_SALE_COLUMNS,
        revenue("quantity", "unit_price").alias("total_revenue"),
        cost("quantity", "unit_cost").alias("total_cost"),
        profit("quantity", "unit_price", "unit_cost").alias("total_profit"),
    )


def quantity_by_product(fact: DataFrame) -> DataFrame:
    """Units sold per product."""
    return fact.groupBy("product_id").agg(F.sum("quantity").alias("total_quantity"))


def dim_profit_cost(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Units per product, then priced per product version (aggregate before the join)."""
    return price_units(quantity_by_product(fact), product)


def price_units(units: DataFrame, product: DataFrame) -> DataFrame:
    """Units per product priced with every version of the product."""
    prices = product.select("product_id", "unit_cost", "unit_price")
    joined = units.join(prices, "product_id", "inner")
    return joined.select(
        "product_id",
        F.col("total_quantity").cast("bigint").alias("total_quantity"),
        revenue("total_quantity", "unit_price").alias("total_revenue"),
        cost("total_quantity", "unit_cost").alias("total_cost"),
        profit("total_quantity", "unit_price", "unit_cost").alias("total_profit"),
    )


# --- the star ----------------------------------------------------------------

class Star(Mapping[str, DataFrame]):
    """The eight star tables by name, with attribute shortcuts for reports."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._tables = dict(tables)

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    @property
    def fact(self) -> DataFrame:
        return self._tables[FACT]

    @property
    def customer(self) -> DataFrame:
        return self._tables["dim_customer"]

    @property
    def location(self) -> DataFrame:
        return self._tables["dim_location"]

    @property
    def product(self) -> DataFrame:
        return self._tables["dim_product"]

    @property
    def promotion(self) -> DataFrame:
        return self._tables["dim_promotion"]

    @property
    def review(self) -> DataFrame:
        return self._tables["dim_review"]

    @property
    def shipping(self) -> DataFrame:
        return self._tables["dim_shipping"]

    @property
    def profit_cost(self) -> DataFrame:
        return self._tables[PROFIT_COST]

    def keyed(self) -> dict[str, DataFrame]:
        """The seven tables with a declared key."""
        return {name: self._tables[name] for name in KEYED_TABLES}


def star_from_raw(raw: DataFrame, product: DataFrame | None = None) -> Star:
    """The star as lazy DataFrames over ``raw`` (nothing is written).

    With a stored ``product`` dimension, whose size can be checked, the fact takes its
    prices by broadcast where it fits, so sales are not shuffled by product.
    """
    tables = {d.table: build_dimension(raw, d) for d in DIMENSIONS if d is not DIM_PRODUCT or product is None}
    tables.setdefault(DIM_PRODUCT.table, product)
    tables[FACT] = fact_sales(raw, tables["dim_product"], broadcast=product is not None and fits_broadcast(product))
    tables[PROFIT_COST] = dim_profit_cost(tables[FACT], tables["dim_product"])
    return Star(tables)


def load_star(store: TableStore) -> Star:
    """The star as stored in ``store``."""
    return Star({name: store.read(name) for name in STAR_TABLES})


def register_views(star: Mapping[str, DataFrame], prefix: str = "") -> list[str]:
    """Publish every star table as a temporary view, so SQL users can query the star."""
    names = []
    for name, df in star.items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def publish_views(source: str, store: TableStore) -> list[str]:
    """Store the fact, and publish every other table of the star as a view; returns the names of the views.

    ``source`` is the Parquet folder of the staged sales.  The dimensions are views over it, and the rollup is a view over
    the stored fact and the product view, so they follow new deliveries without a rebuild: add rows to ``source`` and call
    ``follow_source``.  The fact keeps the sales and prices of its last build.
    """
    raw = store.spark.read.parquet(source)
    views = Star({spec.table: build_dimension(raw, spec) for spec in DIMENSIONS})
    prices = store.replace("fact_prices", views.product.select("product_id", "unit_cost", "unit_price"))
    fact = store.replace(FACT, fact_sales(raw, prices, broadcast=fits_broadcast(prices)))
    register_views({FACT: fact})
    return register_views({**views, PROFIT_COST: dim_profit_cost(fact, views.product)})


def follow_source(spark: SparkSession, views: list[str]) -> None:
    """Let published views read the files that their source has now."""
    for name in views:
        spark.catalog.refreshTable(name)


def table_counts(star: Mapping[str, DataFrame], names: list[str] | None = None) -> DataFrame:
    """One row per table: table_name, rows."""
    parts = [star[n].agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
             .select(F.lit(n).alias("table_name"), "rows") for n in (names or STAR_TABLES)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_input(df: DataFrame) -> DataFrame:
    """The staged-sales columns of a delivery (drops batch numbers and staging columns)."""
    return df.select(*RAW_COLUMNS)


# --- stored runs --------------------------------------------------------------

def run_concurrently(steps: list[Callable[[], object]]) -> list:
    """Run independent Spark writes as concurrent jobs (one driver thread each).

    The six dimensions do not depend on each other, so their jobs are submitted
    together and share the executors instead of queueing one after another.
    """
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def build_star(raw: DataFrame, store: TableStore, for_merges: bool = False) -> Star:
    """Full build: write the six dimensions, then the fact, then the rollup.

    With ``for_merges`` the keyed tables are stored by ranges of their keys, as ``upsert_star`` uses them.
    """
    def write(name: str, df: DataFrame) -> DataFrame:
        return store.replace(name, df, TABLE_KEYS[name] if for_merges else None)

    run_concurrently([(lambda spec=spec: write(spec.table, build_dimension(raw, spec))) for spec in DIMENSIONS])
    product = store.read(DIM_PRODUCT.table)
    fact = write(FACT, fact_sales(raw, product, broadcast=fits_broadcast(product)))
    store.replace(PROFIT_COST, dim_profit_cost(fact, product))
    return load_star(store)


def rebuild_star(deliveries: list[DataFrame], store: TableStore) -> Star:
    """Recovery: rebuild every table in full from the union of all deliveries."""
    raw = raw_input(deliveries[0])
    for d in deliveries[1:]:
        raw = raw.unionByName(raw_input(d))
    return build_star(raw, store)


def refresh_star(delta_raw: DataFrame, store: TableStore) -> Star:
    """Incremental run: append rows above each table's stored maximum key.

    Dimensions go first, so new sales are priced against the refreshed product
    dimension; stored rows never change.  The rollup is rebuilt from the stored fact,
    so that it is right again after a refresh that was stopped halfway.
    """
    delta_raw = raw_input(delta_raw)

    def append_dimension(spec: DimensionSpec) -> DataFrame:
        mark = store.largest_key(spec.table, spec.key)
        return store.append(spec.table, above_mark(build_dimension(delta_raw, spec), spec.key, mark))

    run_concurrently([(lambda spec=spec: append_dimension(spec)) for spec in DIMENSIONS])
    product = store.read(DIM_PRODUCT.table)
    # The fact's mark is taken once as a literal: the filter then reaches the
    # Parquet scan of the delivery, and it names exactly the rows this run appends.
    mark = store.largest_key(FACT, FACT_KEY)
    priced = fact_sales(delta_raw, product, broadcast=fits_broadcast(product))
    store.append(FACT, above_mark(priced, FACT_KEY, mark))
    store.replace(PROFIT_COST, dim_profit_cost(store.read(FACT), product))
    return load_star(store)


def rejected_table(name: str) -> str:
    return f"rejected_{name}"


def upsert_star(delta_raw: DataFrame, store: TableStore) -> tuple[Star, DataFrame]:
    """Key merge of a delivery into every keyed table; returns the star and rejected-key counts.

    Each table's delta is built from the delivery alone and made distinct.  Rejected
    delta rows (NULL key, or a key with several distinct delta rows) are written to
    ``rejected_<table>`` with their key.
    """
    delta_raw = raw_input(delta_raw)
    spark = delta_raw.sparkSession

    def merge_table(name: str) -> int:
        key = TABLE_KEYS[name]
        if name == FACT:
            product = store.read(DIM_PRODUCT.table)
            delta = fact_sales(delta_raw, product, broadcast=fits_broadcast(product))
        else:
            delta = build_dimension(delta_raw, DIMENSION_BY_TABLE[name])
        merge = store.merge(name, delta, key)
        rejected = store.replace(rejected_table(name), merge.rejected.withColumn("rejected_key", F.col(key)))
        return rejected.agg(F.count_distinct("rejected_key")).first()[0]

    # The dimension merges are independent; the fact is priced against the merged
    # product dimension, so it waits for them.
    dimensions = [d.table for d in DIMENSIONS]
    merged = run_concurrently([(lambda name=name: merge_table(name)) for name in dimensions])
    counts = list(zip(dimensions, merged)) + [(FACT, merge_table(FACT))]
    store.replace(PROFIT_COST, dim_profit_cost(store.read(FACT), store.read(DIM_PRODUCT.table)))
    counts.append((PROFIT_COST, 0))
    rejected_counts = spark.createDataFrame(counts, "table_name string, rejected_keys bigint")
    return load_star(store), rejected_counts


def merged_table(stored: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Lazy key merge of one table (no write)."""
    return upsert_by_key(stored, delta, key).merged


def rejected_rows(delta: DataFrame, key: str) -> DataFrame:
    return split_delta(delta, key)[1]


def star_quality(star: Star) -> DataFrame:
    """All declared checks on a star: unique and not_null keys, non-negative quantity."""
    return quality_report(star.keyed(), TABLE_KEYS, FACT)


def gated_refresh(delta_raw: DataFrame, store: TableStore) -> tuple[Star, bool, list]:
    """Check the stored star first; refresh only if every check passes.

    Returns the star, whether the refresh ran, and the failing checks (logged).
    """
    failing = star_quality(load_star(store)).where(~F.col("passed")).collect()
    for row in failing:
        log.warning("quality check %s on %s failed %d times; refresh skipped",
                    row["check_name"], row["table_name"], row["failures"])
    if failing:
        return load_star(store), False, failing
    return refresh_star(delta_raw, store), True, []
