"""Runnable jobs: each takes a SparkSession and the folder holding the source tables.

Sources are ``<folder>/raw_sales.parquet`` (the staged sales),
``raw_sales_increment.parquet`` (later deliveries, with ``batch_no``),
``landing_lines.parquet`` (raw CSV lines of landed files) and
``saved_views.parquet`` (saved dashboard filter states).

Jobs that store tables write them to a fresh folder under the session's shared
``spark.checkpoint.dir`` (see ``salestar.sources.tables.new_run_folder``), so
runs never collide and executors can always reach the files.  Report jobs store the
product dimension and build the rest of the star lazily; nothing is collected to the driver except
single scalars that decide control flow (a quality gate, a rejected-key count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.functions.json_cells import cell_shape
from salestar.functions.measures import exact_sum, to_double
from salestar.operators.incremental import above_high_water_mark, append_above_mark, max_key
from salestar.operators.quality import check_quantity, relationships
from salestar.operators.quality import duplicate_keys as find_duplicate_keys
from salestar.operators.quality import null_key_rows as count_null_key_rows
from salestar.plans import history, loads, reports, star as st, views
from salestar.sources import landing
from salestar.sources.tables import RAW_NESTED_COLUMNS, TableStore, new_run_folder, read_table, table_path
from salestar.streaming import refresh as stream

RAW = "raw_sales"
INCREMENT = "raw_sales_increment"
LANDING = "landing_lines"
SAVED_VIEWS = "saved_views"


def _with_nested_cells(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    # JSON objects that repeat a key are valid; the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_table(spark, sf_dir, name)


def raw_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _with_nested_cells(spark, sf_dir, RAW)


def raw_increment(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _with_nested_cells(spark, sf_dir, INCREMENT)


def star_of(spark: SparkSession, sf_dir: str) -> st.Star:
    """The star over the staged sales: products are stored first, everything else is lazy."""
    raw = raw_sales(spark, sf_dir)
    product = new_store(spark, "products").replace(st.DIM_PRODUCT.table, st.dim_product(raw))
    return st.star_from_raw(raw, product)


def new_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_run_folder(spark, label))


def stored_star(spark: SparkSession, sf_dir: str, label: str, for_merges: bool = False) -> TableStore:
    """A fresh store holding the full build over the staged sales."""
    store = new_store(spark, label)
    st.build_star(raw_sales(spark, sf_dir), store, for_merges)
    return store


# --- building the star ---------------------------------------------------------

def build_star_full(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and write all eight star tables from the staged sales; row count per table."""
    store = new_store(spark, "build_star_full")
    return st.table_counts(st.build_star(raw_sales(spark, sf_dir), store))


def _write_dimension(spark: SparkSession, sf_dir: str, spec: st.DimensionSpec) -> DataFrame:
    store = new_store(spark, spec.table)
    return store.replace(spec.table, st.build_dimension(raw_sales(spark, sf_dir), spec))


def dim_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer dimension from the nested customer cells, written in full."""
    return _write_dimension(spark, sf_dir, st.DIM_CUSTOMER)


def dim_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store location dimension from the nested location cells, written in full."""
    return _write_dimension(spark, sf_dir, st.DIM_LOCATION)


def dim_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Product dimension with unit cost and price, written in full."""
    return _write_dimension(spark, sf_dir, st.DIM_PRODUCT)


def dim_promotion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Promotion dimension, written in full."""
    return _write_dimension(spark, sf_dir, st.DIM_PROMOTION)


def dim_review(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Review dimension (rating and comment per review), written in full."""
    return _write_dimension(spark, sf_dir, st.DIM_REVIEW)


def dim_shipping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shipping dimension (method and cost), written in full."""
    return _write_dimension(spark, sf_dir, st.DIM_SHIPPING)


def fact_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every staged sale priced with the product dimension, written in full."""
    raw = raw_sales(spark, sf_dir)
    store = new_store(spark, "fact_sales")
    product = store.replace(st.DIM_PRODUCT.table, st.dim_product(raw))
    return store.replace(st.FACT, st.fact_sales(raw, product, broadcast=st.fits_broadcast(product)))


def dim_profit_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units, revenue, cost and profit per sold product, written in full."""
    raw = raw_sales(spark, sf_dir)
    store = new_store(spark, "dim_profit_cost")
    product = store.replace(st.DIM_PRODUCT.table, st.dim_product(raw))
    fact = store.replace(st.FACT, st.fact_sales(raw, product, broadcast=st.fits_broadcast(product)))
    return store.replace(st.PROFIT_COST, st.dim_profit_cost(fact, product))


def publish_star_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the fact as a table and all else as views; rows of each before and after a delivery joins the source."""
    store = new_store(spark, "publish_star_views")
    source = store.path("staged_sales")
    raw_sales(spark, sf_dir).write.parquet(source)
    views_of_star = st.publish_views(source, store)

    def counted(column: str) -> DataFrame:
        now = st.table_counts({name: spark.table(name) for name in st.STAR_TABLES})
        return store.replace(column, now.withColumnRenamed("rows", column))

    before = counted("rows_before")
    st.raw_input(raw_increment(spark, sf_dir)).write.mode("append").parquet(source)
    st.follow_source(spark, views_of_star)
    kind = F.when(F.col("table_name").isin(views_of_star), "view").otherwise("table").alias("kind")
    return before.join(counted("rows_after"), "table_name").select("table_name", kind, "rows_before", "rows_after")


def high_water_marks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Largest key of each incrementally loaded table: the mark the next load filters on."""
    star = star_of(spark, sf_dir)
    parts = [max_key(star[name], key).select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
                                              F.col("max_key").cast("bigint"))
             for name, key in st.TABLE_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_join_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every fact row with the labels of all six dimensions."""
    return reports.star_join_wide(star_of(spark, sf_dir))


# --- incremental loads and merges -----------------------------------------------

def _dimension_incremental(spark: SparkSession, sf_dir: str, spec: st.DimensionSpec) -> DataFrame:
    store = new_store(spark, f"{spec.table}_incremental")
    store.replace(spec.table, st.build_dimension(raw_sales(spark, sf_dir), spec))
    stored = store.read(spec.table)
    new_rows = above_high_water_mark(st.build_dimension(raw_increment(spark, sf_dir), spec), stored, spec.key)
    return store.append(spec.table, new_rows)


def dim_customer_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append customers above the stored maximum customer_id."""
    return _dimension_incremental(spark, sf_dir, st.DIM_CUSTOMER)


def dim_location_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append locations above the stored maximum location_id."""
    return _dimension_incremental(spark, sf_dir, st.DIM_LOCATION)


def dim_product_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append products above the stored maximum product_id."""
    return _dimension_incremental(spark, sf_dir, st.DIM_PRODUCT)


def dim_promotion_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append promotions above the stored maximum promotion_id."""
    return _dimension_incremental(spark, sf_dir, st.DIM_PROMOTION)


def dim_review_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append reviews above the stored maximum review_id."""
    return _dimension_incremental(spark, sf_dir, st.DIM_REVIEW)


def dim_shipping_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append shipping options above the stored maximum shipping_id."""
    return _dimension_incremental(spark, sf_dir, st.DIM_SHIPPING)


def fact_sales_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append sales above the stored maximum sale_id, priced with the refreshed products."""
    raw, inc = raw_sales(spark, sf_dir), raw_increment(spark, sf_dir)
    store = new_store(spark, "fact_sales_incremental")
    product = store.replace(st.DIM_PRODUCT.table, st.dim_product(raw))
    store.replace(st.FACT, st.fact_sales(raw, product, broadcast=st.fits_broadcast(product)))
    product = store.append(st.DIM_PRODUCT.table,
                           above_high_water_mark(st.dim_product(inc), product, st.DIM_PRODUCT.key))
    stored = store.read(st.FACT)
    priced = st.fact_sales(st.raw_input(inc), product, broadcast=st.fits_broadcast(product))
    return store.append(st.FACT, above_high_water_mark(priced, stored, st.FACT_KEY))


def refresh_star_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the stored star with all later deliveries in one incremental run."""
    store = stored_star(spark, sf_dir, "refresh_star_incremental")
    return st.table_counts(st.refresh_star(raw_increment(spark, sf_dir), store))


def dim_customer_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the delivered customers into the stored customer dimension by key."""
    store = new_store(spark, "dim_customer_upsert")
    store.replace(st.DIM_CUSTOMER.table, st.dim_customer(raw_sales(spark, sf_dir)), st.DIM_CUSTOMER.key)
    return _merge(store, st.DIM_CUSTOMER.table, st.dim_customer(raw_increment(spark, sf_dir)), st.DIM_CUSTOMER.key)


def _merge(store: TableStore, name: str, delta: DataFrame, key: str) -> DataFrame:
    """The table after a merge; rejected rows are stored beside it."""
    merge = store.merge(name, delta, key)
    store.replace(st.rejected_table(name), merge.rejected.withColumn("rejected_key", F.col(key)))
    return merge.merged


def fact_sales_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge re-sent and new sales into the stored fact by sale_id (products merged first)."""
    raw, inc = raw_sales(spark, sf_dir), st.raw_input(raw_increment(spark, sf_dir))
    store = new_store(spark, "fact_sales_upsert")
    product = store.replace(st.DIM_PRODUCT.table, st.dim_product(raw), st.DIM_PRODUCT.key)
    store.replace(st.FACT, st.fact_sales(raw, product, broadcast=st.fits_broadcast(product)), st.FACT_KEY)
    product = _merge(store, st.DIM_PRODUCT.table, st.dim_product(inc), st.DIM_PRODUCT.key)
    return _merge(store, st.FACT, st.fact_sales(inc, product, broadcast=st.fits_broadcast(product)), st.FACT_KEY)


def upsert_star_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all later deliveries into the stored star by key; rows and rejected keys per table."""
    store = stored_star(spark, sf_dir, "upsert_star_by_key", for_merges=True)
    star, rejected = st.upsert_star(raw_increment(spark, sf_dir), store)
    return st.table_counts(star).join(rejected, "table_name").select("table_name", "rows", "rejected_keys")


def quality_gated_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the stored star; refresh it with the later deliveries only if every check passes."""
    store = stored_star(spark, sf_dir, "quality_gated_refresh")
    star, refreshed, _ = st.gated_refresh(raw_increment(spark, sf_dir), store)
    return st.table_counts(star).withColumn("refreshed", F.lit(refreshed))


def kpi_after_each_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Yearly headlines after the first load and after each delivery, from monthly totals that every run adds to."""
    return history.load_with_headlines(raw_sales(spark, sf_dir), raw_increment(spark, sf_dir), new_store(spark, "headlines"))


def nightly_load_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the first load, each later delivery and the landed files added to each table of one kept star."""
    return history.load_with_history(raw_sales(spark, sf_dir), raw_increment(spark, sf_dir),
                                     read_table(spark, sf_dir, LANDING), new_store(spark, "nightly"))


def rebuild_star_from_all_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace every stored table with a full build over the staged sales and all deliveries."""
    store = stored_star(spark, sf_dir, "rebuild_star")
    return st.table_counts(st.rebuild_star([raw_sales(spark, sf_dir), raw_increment(spark, sf_dir)], store))


def late_sales_skipped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delivered sales at or below the fact's mark: corrections of known sales or late new ones."""
    raw = raw_sales(spark, sf_dir)
    mark = max_key(st.star_from_raw(raw).fact, st.FACT_KEY).scalar()
    inc = raw_increment(spark, sf_dir)
    skipped = inc.where(F.col("sale_id").isNotNull() & (F.col("sale_id") <= mark))
    ids = skipped.select("sale_id").distinct()
    known = raw.select("sale_id").join(ids, "sale_id", "left_semi").distinct().withColumn("_known", F.lit(True))
    out = skipped.join(known, "sale_id", "left")
    return out.select(F.col("batch_no").cast("int"), "sale_id", "sale_date", "quantity",
                      F.when(F.col("_known"), F.lit("correction")).otherwise(F.lit("late")).alias("kind"))


def full_vs_incremental_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per sale, where the incremental fact and a full rebuild over all deliveries disagree."""
    raw, inc = raw_sales(spark, sf_dir), st.raw_input(raw_increment(spark, sf_dir))
    full = st.fact_sales(raw.unionByName(inc), st.dim_product(raw.unionByName(inc)))
    product = append_above_mark(st.dim_product(raw), st.dim_product(inc), st.DIM_PRODUCT.key)
    incremental = append_above_mark(st.fact_sales(raw, st.dim_product(raw)), st.fact_sales(inc, product),
                                    st.FACT_KEY)

    def per_sale(fact: DataFrame, rows: str, prof: str) -> DataFrame:
        return fact.where(F.col("sale_id").isNotNull()).groupBy("sale_id").agg(
            F.count(F.lit(1)).alias(rows), exact_sum("total_profit").alias(prof))

    j = per_sale(full, "full_rows", "full_profit").join(
        per_sale(incremental, "incremental_rows", "incremental_profit"), "sale_id", "full")
    out = j.select("sale_id", F.coalesce("full_rows", F.lit(0)).cast("bigint").alias("full_rows"),
                   F.coalesce("incremental_rows", F.lit(0)).cast("bigint").alias("incremental_rows"),
                   "full_profit", "incremental_profit")
    differs = (F.col("full_rows") != F.col("incremental_rows")) | ~F.col("full_profit").eqNullSafe(
        F.col("incremental_profit"))
    return out.where(differs).select("sale_id", "full_rows", "incremental_rows",
                                     to_double("full_profit").alias("full_profit"),
                                     to_double("incremental_profit").alias("incremental_profit"))


def sales_without_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged sales that drop out of the fact: NULL or unknown product_id."""
    raw = raw_sales(spark, sf_dir)
    known = st.dim_product(raw).where(F.col("product_id").isNotNull()).select("product_id").distinct()
    cols = ["sale_id", "product_id", "quantity", "sale_date"]
    null_product = raw.where(F.col("product_id").isNull()).select(*cols, F.lit("null_product").alias("reason"))
    unknown = raw.where(F.col("product_id").isNotNull()).join(known, "product_id", "left_anti").select(
        *cols, F.lit("unknown_product").alias("reason"))
    return null_product.unionByName(unknown)


# --- checks ---------------------------------------------------------------------

def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Failures of every declared check on the star built from the staged sales."""
    return st.star_quality(star_of(spark, sf_dir))


def dimension_relationship_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """After a refresh: sales whose keys are missing, unmatched or ambiguous in each dimension."""
    star = st.refresh_star(raw_increment(spark, sf_dir), stored_star(spark, sf_dir, "relationships"))
    return relationships(star.fact, {d.table: star[d.table] for d in st.DIMENSIONS}, st.TABLE_KEYS)


def duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Key values found in more than one row of any keyed star table."""
    return find_duplicate_keys(star_of(spark, sf_dir).keyed(), st.TABLE_KEYS)


def null_key_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows with a NULL key per keyed star table."""
    return count_null_key_rows(star_of(spark, sf_dir).keyed(), st.TABLE_KEYS)


def negative_quantity_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact rows with a negative quantity."""
    return check_quantity(star_of(spark, sf_dir).fact)


def product_version_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Products whose key carries several attribute sets, and the extra fact rows that causes."""
    raw = raw_sales(spark, sf_dir)
    versions = st.dim_product(raw).where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("versions"), F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price")).where(F.col("versions") > 1)
    sales = raw.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("sales"))
    out = versions.join(sales, "product_id", "left").withColumn("sales", F.coalesce("sales", F.lit(0)))
    return out.select("product_id", F.col("versions").cast("bigint"), "min_unit_price", "max_unit_price",
                      F.col("sales").cast("bigint"),
                      (F.col("sales") * (F.col("versions") - 1)).cast("bigint").alias("extra_fact_rows"))


def nested_cell_shapes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shape of every nested cell of the staged sales, counted per column."""
    raw = raw_sales(spark, sf_dir)
    long = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), cell_shape(c).alias("shape")) for c in RAW_NESTED_COLUMNS
    ])).alias("c")).select("c.column_name", "c.shape")
    return long.groupBy("column_name", "shape").agg(F.count(F.lit(1)).cast("bigint").alias("cells"))


# --- reports ---------------------------------------------------------------------

def order_kpi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units per month of the latest year with the naive year-over-year change."""
    return reports.order_kpi(star_of(spark, sf_dir))


def profit_kpi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profit per month of the latest year with the naive year-over-year change."""
    return reports.profit_kpi(star_of(spark, sf_dir))


def order_kpi_filtered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order KPI under the category filter 'Kitchen': the series follows it, the headline does not."""
    return reports.order_kpi(star_of(spark, sf_dir), {"category": ["Kitchen"]})


def profit_kpi_filtered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profit KPI under the country filter 'Germany'."""
    return reports.profit_kpi(star_of(spark, sf_dir), {"country": ["Germany"]})


def profit_by_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profit by customer name with shares of the total."""
    return reports.profit_by_customer(star_of(spark, sf_dir))


def profit_by_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profit by store country with shares of the total."""
    return reports.profit_by_location(star_of(spark, sf_dir))


def profit_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profit by product category with shares of the total."""
    return reports.profit_by_category(star_of(spark, sf_dir))


def profit_by_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profit by product name with shares of the total."""
    return reports.profit_by_product(star_of(spark, sf_dir))


def profit_by_promotion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profit by promotion name with shares of the total."""
    return reports.profit_by_promotion(star_of(spark, sf_dir))


def profit_by_shipping_method(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profit by shipping method with shares of the total."""
    return reports.profit_by_shipping_method(star_of(spark, sf_dir))


def total_profit_kpi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Total profit and units of all sales."""
    return reports.total_profit_kpi(star_of(spark, sf_dir))


def total_profit_kpi_filtered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Total profit for customer 'Ada Okafor' within the categories Kitchen and Lighting."""
    return reports.total_profit_kpi(star_of(spark, sf_dir),
                                    {"customer_name": ["Ada Okafor"], "category": ["Kitchen", "Lighting"]})


def profit_by_category_filtered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profit by category for stores in Japan; shares keep the unfiltered denominator."""
    return reports.profit_by_category(star_of(spark, sf_dir), {"country": ["Japan"]})


def profit_by_category_cross_filtered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profit by category with 'Walk-in Customer' selected on the customer sheet and
    'Kitchen' selected on this sheet, which the sheet itself ignores."""
    star = star_of(spark, sf_dir)
    selections = {"customer_name": ["Walk-in Customer"], "category": ["Kitchen"]}
    return reports.profit_by_category(star, reports.cross_filters(None, selections, "category"))


def profit_over_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily profit with the fitted trend value."""
    return reports.profit_over_time(star_of(spark, sf_dir))


def profit_trend_line(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The least-squares line through daily profit."""
    return reports.profit_trend_line(star_of(spark, sf_dir))


def repeat_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers with more than one sale, by profit."""
    return reports.repeat_customers(star_of(spark, sf_dir))


def customer_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Returning customers and their profit by first-purchase month."""
    return reports.cohort_retention(star_of(spark, sf_dir))


def category_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units, revenue, cost, profit and margin per category."""
    return reports.category_performance(star_of(spark, sf_dir))


def product_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units, revenue, cost, profit and margin per product name."""
    return reports.product_performance(star_of(spark, sf_dir))


def profit_seasonality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profit per calendar month over all years."""
    return reports.profit_seasonality(star_of(spark, sf_dir))


def geo_drilldown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profit by country and city with subtotals and a grand total."""
    return reports.geo_drilldown(star_of(spark, sf_dir))


def filter_domain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Members each shared dashboard filter offers."""
    return reports.filter_domain(star_of(spark, sf_dir))


def latest_year_profit_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest- and previous-year profit per category."""
    return reports.latest_year_profit_by_category(star_of(spark, sf_dir))


def yoy_profit_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest- and previous-year profit per store country."""
    return reports.yoy_profit_by_country(star_of(spark, sf_dir))


def total_cost_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Total cost per product category."""
    return reports.total_cost_by_category(star_of(spark, sf_dir))


def kpi_series_endpoints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First and last month values of the two KPI series."""
    return reports.kpi_series_endpoints(star_of(spark, sf_dir))


def profit_by_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profit by week, quarter and year."""
    return reports.profit_by_period(star_of(spark, sf_dir))


def formatted_kpi_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Headline measures with their euro and percent labels."""
    return reports.formatted_kpi_labels(star_of(spark, sf_dir))


def profit_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly profit with a six-month linear-trend forecast."""
    return reports.profit_forecast(star_of(spark, sf_dir))


def review_rating_by_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Review counts and average in-range rating per product name."""
    return reports.review_rating_by_product(star_of(spark, sf_dir))


def profit_cost_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Products whose per-product rollup disagrees with the fact, and by how much."""
    return reports.profit_cost_reconciliation(star_of(spark, sf_dir))


def discount_and_shipping_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Discounts and shipping costs per promotion, which the profit measure leaves out."""
    return reports.discount_and_shipping_exposure(star_of(spark, sf_dir))


def sales_overview_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All eight dashboard sheets as one long table, for stores in Germany and with
    'Walk-in Customer' selected on the customer sheet, which itself keeps all customers."""
    star = st.load_star(stored_star(spark, sf_dir, "sales_overview_dashboard"))
    return reports.sales_overview_long(reports.sales_overview(
        star, filters={"country": ["Germany"]}, selections={"customer_name": ["Walk-in Customer"]}))


def saved_view_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Headline totals of every saved view."""
    return views.saved_view_totals(star_of(spark, sf_dir), read_table(spark, sf_dir, SAVED_VIEWS))


def saved_view_category_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The profit-by-category sheet of every saved view."""
    return views.saved_view_category_shares(star_of(spark, sf_dir), read_table(spark, sf_dir, SAVED_VIEWS))


# --- landing files and streams ---------------------------------------------------------

def stage_sales_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the landed CSV lines (each file once) and return the accepted rows."""
    staging = landing.StagingArea(spark, new_run_folder(spark, "staging"))
    staging.stage(read_table(spark, sf_dir, LANDING))
    return staging.staged()


def validate_staged_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per landed file: lines read, rows loaded, lines rejected, malformed nested cells."""
    return landing.validate_load(_with_nested_cells(spark, sf_dir, LANDING))


def landing_to_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage new landing files, check them, and refresh the stored star with the accepted rows."""
    store = stored_star(spark, sf_dir, "landing_to_star")
    return st.table_counts(loads.load_landed_files(read_table(spark, sf_dir, LANDING), store))


def _pattern(sf_dir: str, name: str) -> str:
    """A pattern that matches a table alone, be it one file or a folder; a stream takes no plain path of a file."""
    return table_path(sf_dir, name)[:-1] + "[t]"


def refresh_star_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep the stored star current from the deliveries read as a stream."""
    store = stored_star(spark, sf_dir, "refresh_star_stream")
    stream.refresh_star_stream(spark, _pattern(sf_dir, INCREMENT), store, store.path("_stream_checkpoint"))
    return st.table_counts(st.load_star(store))


def stream_profit_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profit by category, republished after every streamed delivery."""
    store = stored_star(spark, sf_dir, "stream_profit_by_category")
    stream.refresh_star_stream(spark, _pattern(sf_dir, INCREMENT), store, store.path("_stream_checkpoint"),
                               publish=stream.publish_profit_by_category)
    return store.read(stream.PUBLISHED_PROFIT_BY_CATEGORY)

