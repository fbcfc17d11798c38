"""Reference SQL (DuckDB dialect) stating what the star and its reports return.

Each constant is one self-contained query over the source tables registered as
views under their own names (``raw_sales``, ``raw_sales_increment``,
``saved_views``).  The tests run them next to the Spark jobs and compare results;
they are a second, independent statement of the semantics, not an execution
path.  Money sums are taken as ``DECIMAL(24,6)`` per row, as in the Spark code.
"""

# Nested cells of a sales relation flattened into JSON elements: an array gives
# its items, a bare object its field values; anything else gives nothing.
def _elements(source: str, p: str) -> str:
    return f"""
{p}cells AS (
    SELECT 'customer' AS col, customer AS j FROM {source} UNION ALL
    SELECT 'location', location FROM {source} UNION ALL
    SELECT 'product', product FROM {source} UNION ALL
    SELECT 'promotion', promotion FROM {source} UNION ALL
    SELECT 'review', review FROM {source} UNION ALL
    SELECT 'shipping', shipping FROM {source}
),
{p}elements AS (
    SELECT col, unnest(CASE WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]')
                            WHEN json_type(j) = 'OBJECT' THEN json_extract(j, '$.*') END) AS v
    FROM {p}cells WHERE json_valid(j)
)"""


def _int(key: str) -> str:
    return (f"CASE WHEN json_type(v->'$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') "
            f"THEN CAST(round(TRY_CAST(v->>'$.{key}' AS DOUBLE)) AS BIGINT) END")


def _float(key: str) -> str:
    return (f"CASE WHEN json_type(v->'$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') "
            f"THEN TRY_CAST(v->>'$.{key}' AS DOUBLE) END")


def _str(key: str) -> str:
    return (f"CASE WHEN json_type(v->'$.{key}') = 'VARCHAR' THEN v->>'$.{key}' "
            f"WHEN json_type(v->'$.{key}') = 'NULL' THEN NULL "
            f"ELSE CAST(v->'$.{key}' AS VARCHAR) END")


def _dims(p: str) -> str:
    return f"""
{p}dim_customer AS (
    SELECT DISTINCT {_int('CustomerID')} AS customer_id, {_str('CustomerName')} AS customer_name,
           {_str('Email')} AS email, {_str('PhoneNumber')} AS phone_number, {_str('LoyaltyStatus')} AS loyalty_status
    FROM {p}elements WHERE col = 'customer'
),
{p}dim_location AS (
    SELECT DISTINCT {_int('LocationID')} AS location_id, {_str('Country')} AS country, {_str('City')} AS city,
           {_str('PostalCode')} AS postal_code, {_str('Region')} AS region
    FROM {p}elements WHERE col = 'location'
),
{p}dim_product AS (
    SELECT DISTINCT {_int('ProductID')} AS product_id, {_str('ProductName')} AS product_name,
           {_str('Category')} AS category, {_float('UnitCost')} AS unit_cost, {_float('UnitPrice')} AS unit_price
    FROM {p}elements WHERE col = 'product'
),
{p}dim_promotion AS (
    SELECT DISTINCT {_int('PromotionID')} AS promotion_id, {_str('PromotionName')} AS promotion_name,
           {_float('DiscountRate')} AS discount_rate
    FROM {p}elements WHERE col = 'promotion'
),
{p}dim_review AS (
    SELECT DISTINCT {_int('ReviewID')} AS review_id, {_int('ProductID')} AS product_id,
           {_int('CustomerID')} AS customer_id, {_int('Rating')} AS rating, {_str('Comment')} AS comment
    FROM {p}elements WHERE col = 'review'
),
{p}dim_shipping AS (
    SELECT DISTINCT {_int('ShippingID')} AS shipping_id, {_str('Method')} AS method, {_float('Cost')} AS cost
    FROM {p}elements WHERE col = 'shipping'
)"""


def _fact(name: str, source: str, product: str) -> str:
    return f"""
{name} AS (
    SELECT s.sale_id, s.quantity, s.sale_date, s.location_id, s.customer_id, s.product_id, s.promotion_id,
           s.shipping_id, s.review_id,
           s.quantity * p.unit_price AS total_revenue, s.quantity * p.unit_cost AS total_cost,
           s.quantity * p.unit_price - s.quantity * p.unit_cost AS total_profit
    FROM {source} s JOIN {product} p ON s.product_id = p.product_id
)"""


def _profit_cost(name: str, fact: str, product: str) -> str:
    return f"""
{name} AS (
    SELECT q.product_id, CAST(q.total_quantity AS BIGINT) AS total_quantity,
           q.total_quantity * p.unit_price AS total_revenue, q.total_quantity * p.unit_cost AS total_cost,
           q.total_quantity * p.unit_price - q.total_quantity * p.unit_cost AS total_profit
    FROM (SELECT product_id, SUM(quantity) AS total_quantity FROM {fact} GROUP BY product_id) q
    JOIN {product} p ON q.product_id = p.product_id
)"""


_ELEMENTS = _elements("raw_sales", "")
_DIMS = _dims("") + "," + _fact("fact_sales", "raw_sales", "dim_product") + """,
grand AS (SELECT SUM(CAST(total_profit AS DECIMAL(24,6))) AS p FROM fact_sales)"""

STAR_CTES = f"WITH {_ELEMENTS},{_DIMS}"

DIM_CUSTOMER_SQL = STAR_CTES + "\nSELECT * FROM dim_customer"
DIM_LOCATION_SQL = STAR_CTES + "\nSELECT * FROM dim_location"
DIM_PRODUCT_SQL = STAR_CTES + "\nSELECT * FROM dim_product"
DIM_PROMOTION_SQL = STAR_CTES + "\nSELECT * FROM dim_promotion"
DIM_REVIEW_SQL = STAR_CTES + "\nSELECT * FROM dim_review"
DIM_SHIPPING_SQL = STAR_CTES + "\nSELECT * FROM dim_shipping"
FACT_SALES_SQL = STAR_CTES + "\nSELECT * FROM fact_sales"

DIM_PROFIT_COST_SQL = STAR_CTES + """
, q AS (SELECT product_id, SUM(quantity) AS total_quantity FROM fact_sales GROUP BY product_id)
SELECT q.product_id, CAST(q.total_quantity AS BIGINT) AS total_quantity,
       q.total_quantity * p.unit_price AS total_revenue, q.total_quantity * p.unit_cost AS total_cost,
       q.total_quantity * p.unit_price - q.total_quantity * p.unit_cost AS total_profit
FROM q JOIN dim_product p ON q.product_id = p.product_id"""


def _profit_by(dim: str, key: str, label: str) -> str:
    return STAR_CTES + f"""
, pairs AS (SELECT DISTINCT {key}, {label} FROM {dim})
SELECT l.{label}, CAST(SUM(CAST(f.total_profit AS DECIMAL(24,6))) AS DOUBLE) AS total_profit,
       CAST(SUM(CAST(f.total_profit AS DECIMAL(24,6))) AS DOUBLE) / NULLIF(CAST((SELECT p FROM grand) AS DOUBLE), 0)
           AS profit_share
FROM fact_sales f LEFT JOIN pairs l ON f.{key} = l.{key}
GROUP BY l.{label}"""


PROFIT_BY_CUSTOMER_SQL = _profit_by("dim_customer", "customer_id", "customer_name")
PROFIT_BY_LOCATION_SQL = _profit_by("dim_location", "location_id", "country")
PROFIT_BY_CATEGORY_SQL = _profit_by("dim_product", "product_id", "category")
PROFIT_BY_PRODUCT_SQL = _profit_by("dim_product", "product_id", "product_name")
PROFIT_BY_PROMOTION_SQL = _profit_by("dim_promotion", "promotion_id", "promotion_name")
PROFIT_BY_SHIPPING_METHOD_SQL = _profit_by("dim_shipping", "shipping_id", "method")

TOTAL_PROFIT_KPI_SQL = STAR_CTES + """
SELECT CAST(SUM(CAST(total_profit AS DECIMAL(24,6))) AS DOUBLE) AS total_profit,
       CAST(SUM(quantity) AS BIGINT) AS units
FROM fact_sales"""

TOTAL_COST_BY_CATEGORY_SQL = STAR_CTES + """
, pairs AS (SELECT DISTINCT product_id, category FROM dim_product)
SELECT l.category, CAST(SUM(CAST(f.total_cost AS DECIMAL(24,6))) AS DOUBLE) AS total_cost
FROM fact_sales f LEFT JOIN pairs l ON f.product_id = l.product_id
GROUP BY l.category"""


def _performance(label: str) -> str:
    return STAR_CTES + f"""
, pairs AS (SELECT DISTINCT product_id, {label} FROM dim_product)
SELECT l.{label}, CAST(SUM(f.quantity) AS BIGINT) AS units,
       CAST(SUM(CAST(f.total_revenue AS DECIMAL(24,6))) AS DOUBLE) AS total_revenue,
       CAST(SUM(CAST(f.total_cost AS DECIMAL(24,6))) AS DOUBLE) AS total_cost,
       CAST(SUM(CAST(f.total_profit AS DECIMAL(24,6))) AS DOUBLE) AS total_profit,
       CAST(SUM(CAST(f.total_profit AS DECIMAL(24,6))) AS DOUBLE)
           / NULLIF(CAST(SUM(CAST(f.total_revenue AS DECIMAL(24,6))) AS DOUBLE), 0) AS margin
FROM fact_sales f LEFT JOIN pairs l ON f.product_id = l.product_id
GROUP BY l.{label}"""


CATEGORY_PERFORMANCE_SQL = _performance("category")
PRODUCT_PERFORMANCE_SQL = _performance("product_name")

PROFIT_SEASONALITY_SQL = STAR_CTES + """
SELECT CAST(month(sale_date) AS INTEGER) AS month_of_year,
       CAST(SUM(CAST(total_profit AS DECIMAL(24,6))) AS DOUBLE) AS total_profit,
       CAST(SUM(quantity) AS BIGINT) AS units
FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY 1"""

REPEAT_CUSTOMERS_SQL = STAR_CTES + """
SELECT customer_id, CAST(COUNT(DISTINCT sale_id) AS BIGINT) AS sales,
       CAST(SUM(CAST(total_profit AS DECIMAL(24,6))) AS DOUBLE) AS total_profit
FROM fact_sales WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING COUNT(DISTINCT sale_id) > 1"""

_KEYED = """
, keyed AS (
    SELECT 'dim_customer' AS table_name, 'customer_id' AS key_column, customer_id AS k FROM dim_customer UNION ALL
    SELECT 'dim_location', 'location_id', location_id FROM dim_location UNION ALL
    SELECT 'dim_product', 'product_id', product_id FROM dim_product UNION ALL
    SELECT 'dim_promotion', 'promotion_id', promotion_id FROM dim_promotion UNION ALL
    SELECT 'dim_review', 'review_id', review_id FROM dim_review UNION ALL
    SELECT 'dim_shipping', 'shipping_id', shipping_id FROM dim_shipping UNION ALL
    SELECT 'fact_sales', 'sale_id', sale_id FROM fact_sales
)"""

HIGH_WATER_MARKS_SQL = STAR_CTES + _KEYED + """
SELECT table_name, key_column, MAX(k) AS max_key FROM keyed GROUP BY table_name, key_column"""

NULL_KEY_ROWS_SQL = STAR_CTES + _KEYED + """
SELECT table_name, CAST(COUNT(*) FILTER (WHERE k IS NULL) AS BIGINT) AS null_key_rows FROM keyed GROUP BY table_name"""

DUPLICATE_KEYS_SQL = STAR_CTES + _KEYED + """
SELECT table_name, k AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences
FROM keyed WHERE k IS NOT NULL GROUP BY table_name, k HAVING COUNT(*) > 1"""

QUALITY_REPORT_SQL = STAR_CTES + _KEYED + """
, per_key AS (SELECT table_name, k, COUNT(*) AS n FROM keyed GROUP BY table_name, k),
checks AS (
    SELECT 'unique' AS check_name, table_name, CAST(COUNT(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT) AS failures
    FROM per_key GROUP BY table_name
    UNION ALL
    SELECT 'not_null', table_name, CAST(COALESCE(SUM(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) FROM per_key GROUP BY table_name
    UNION ALL
    SELECT 'non_negative_quantity', 'fact_sales', CAST(COUNT(*) FILTER (WHERE quantity < 0) AS BIGINT) FROM fact_sales
)
SELECT check_name, table_name, failures, failures = 0 AS passed FROM checks"""

NEGATIVE_QUANTITY_SALES_SQL = STAR_CTES + "\nSELECT * FROM fact_sales WHERE quantity < 0"

SALES_WITHOUT_PRODUCT_SQL = STAR_CTES + """
SELECT sale_id, product_id, quantity, sale_date, 'null_product' AS reason FROM raw_sales WHERE product_id IS NULL
UNION ALL
SELECT sale_id, product_id, quantity, sale_date, 'unknown_product' FROM raw_sales s
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = s.product_id)"""

FILTER_DOMAIN_SQL = STAR_CTES + """
SELECT DISTINCT 'category' AS field, category AS member FROM dim_product UNION
SELECT DISTINCT 'country', country FROM dim_location UNION
SELECT DISTINCT 'customer_name', customer_name FROM dim_customer UNION
SELECT DISTINCT 'product_name', product_name FROM dim_product"""

PROFIT_BY_CATEGORY_FILTERED_SQL = STAR_CTES + """
, pairs AS (SELECT DISTINCT product_id, category FROM dim_product),
passing AS (SELECT * FROM fact_sales f WHERE EXISTS (
    SELECT 1 FROM dim_location l WHERE l.location_id = f.location_id AND l.country = 'Japan'))
SELECT l.category, CAST(SUM(CAST(f.total_profit AS DECIMAL(24,6))) AS DOUBLE) AS total_profit,
       CAST(SUM(CAST(f.total_profit AS DECIMAL(24,6))) AS DOUBLE) / NULLIF(CAST((SELECT p FROM grand) AS DOUBLE), 0)
           AS profit_share
FROM passing f LEFT JOIN pairs l ON f.product_id = l.product_id
GROUP BY l.category"""

TOTAL_PROFIT_KPI_FILTERED_SQL = STAR_CTES + """
SELECT CAST(SUM(CAST(total_profit AS DECIMAL(24,6))) AS DOUBLE) AS total_profit,
       CAST(SUM(quantity) AS BIGINT) AS units
FROM fact_sales f
WHERE EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = f.customer_id AND c.customer_name = 'Ada Okafor')
  AND EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = f.product_id AND p.category IN ('Kitchen', 'Lighting'))"""

GEO_DRILLDOWN_SQL = STAR_CTES + """
, pairs AS (SELECT DISTINCT location_id, country, city FROM dim_location),
labelled AS (SELECT l.country, l.city, CAST(f.total_profit AS DECIMAL(24,6)) AS p
             FROM fact_sales f LEFT JOIN pairs l ON f.location_id = l.location_id)
SELECT CAST(CASE GROUPING(country, city) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       country, city, CAST(SUM(p) AS DOUBLE) AS total_profit
FROM labelled GROUP BY ROLLUP (country, city)"""


def _yoy(dim: str, key: str, label: str) -> str:
    return STAR_CTES + f"""
, pairs AS (SELECT DISTINCT {key}, {label} FROM {dim}),
y AS (SELECT MAX(year(sale_date)) AS y FROM fact_sales),
t AS (
    SELECT l.{label},
           CAST(SUM(CAST(f.total_profit AS DECIMAL(24,6))) FILTER (WHERE year(f.sale_date) = (SELECT y FROM y))
                AS DOUBLE) AS latest_year_profit,
           CAST(SUM(CAST(f.total_profit AS DECIMAL(24,6))) FILTER (WHERE year(f.sale_date) = (SELECT y FROM y) - 1)
                AS DOUBLE) AS previous_year_profit
    FROM fact_sales f LEFT JOIN pairs l ON f.{key} = l.{key}
    GROUP BY l.{label}
)
SELECT {label}, latest_year_profit, previous_year_profit,
       (latest_year_profit - previous_year_profit) / NULLIF(previous_year_profit, 0) AS pct_change_profit
FROM t"""


LATEST_YEAR_PROFIT_BY_CATEGORY_SQL = _yoy("dim_product", "product_id", "category")
YOY_PROFIT_BY_COUNTRY_SQL = _yoy("dim_location", "location_id", "country")


def _kpi(value: str, cast: str, name: str, latest: str, previous: str) -> str:
    return STAR_CTES + f"""
, m AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, {value} AS v
        FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY 1),
y AS (SELECT MAX(year(month)) AS y FROM m),
h AS (SELECT SUM(v) FILTER (WHERE year(month) = (SELECT y FROM y)) AS cur,
             SUM(v) FILTER (WHERE year(month) = (SELECT y FROM y) - 1) AS prev FROM m),
c AS (SELECT cur, prev, (CAST(cur AS DOUBLE) - CAST(prev AS DOUBLE)) / NULLIF(CAST(prev AS DOUBLE), 0) AS pct FROM h)
SELECT month, CAST(v AS {cast}) AS {name}, CAST((SELECT y FROM y) AS INTEGER) AS latest_year,
       CAST(cur AS {cast}) AS {latest}, CAST(prev AS {cast}) AS {previous},
       pct AS pct_change_{name.replace('total_', '')},
       COALESCE(CASE WHEN cur > prev THEN pct END, 0.0) AS pct_change_{name.replace('total_', '')}_positive,
       COALESCE(CASE WHEN cur < prev THEN pct END, 0.0) AS pct_change_{name.replace('total_', '')}_negative
FROM m, c WHERE year(month) = (SELECT y FROM y)"""


ORDER_KPI_SQL = _kpi("SUM(quantity)", "BIGINT", "units", "latest_year_units", "previous_year_units")
PROFIT_KPI_SQL = _kpi("SUM(CAST(total_profit AS DECIMAL(24,6)))", "DOUBLE", "total_profit",
                      "latest_year_profit", "previous_year_profit")

NESTED_CELL_SHAPES_SQL = """
WITH cells AS (
    SELECT 'customer' AS column_name, customer AS j FROM raw_sales UNION ALL
    SELECT 'location', location FROM raw_sales UNION ALL
    SELECT 'product', product FROM raw_sales UNION ALL
    SELECT 'promotion', promotion FROM raw_sales UNION ALL
    SELECT 'review', review FROM raw_sales UNION ALL
    SELECT 'shipping', shipping FROM raw_sales UNION ALL
    SELECT 'payment', payment FROM raw_sales
),
shaped AS (
    SELECT column_name,
           CASE WHEN j IS NULL THEN 'sql_null'
                WHEN NOT json_valid(j) THEN 'invalid'
                WHEN json_type(j) = 'NULL' THEN 'json_null'
                WHEN json_type(j) = 'ARRAY' AND json_array_length(j) = 0 THEN 'empty_array'
                WHEN json_type(j) = 'ARRAY' THEN 'array'
                WHEN json_type(j) = 'OBJECT' THEN 'object'
                ELSE 'scalar' END AS shape
    FROM cells
)
SELECT column_name, shape, CAST(COUNT(*) AS BIGINT) AS cells FROM shaped GROUP BY 1, 2"""

LATE_SALES_SKIPPED_SQL = STAR_CTES + """
, mark AS (SELECT MAX(sale_id) AS m FROM fact_sales)
SELECT CAST(i.batch_no AS INTEGER) AS batch_no, i.sale_id, i.sale_date, i.quantity,
       CASE WHEN EXISTS (SELECT 1 FROM raw_sales r WHERE r.sale_id = i.sale_id) THEN 'correction' ELSE 'late' END
           AS kind
FROM raw_sales_increment i WHERE i.sale_id IS NOT NULL AND i.sale_id <= (SELECT m FROM mark)"""

PRODUCT_VERSION_CONFLICTS_SQL = STAR_CTES + """
, v AS (SELECT product_id, COUNT(*) AS versions, MIN(unit_price) AS min_unit_price, MAX(unit_price) AS max_unit_price
        FROM dim_product WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1),
s AS (SELECT product_id, COUNT(*) AS sales FROM raw_sales WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT v.product_id, CAST(v.versions AS BIGINT) AS versions, v.min_unit_price, v.max_unit_price,
       CAST(COALESCE(s.sales, 0) AS BIGINT) AS sales,
       CAST(COALESCE(s.sales, 0) * (v.versions - 1) AS BIGINT) AS extra_fact_rows
FROM v LEFT JOIN s ON v.product_id = s.product_id"""

STAR_JOIN_WIDE_SQL = STAR_CTES + """
SELECT f.sale_id, f.quantity, f.sale_date, f.total_profit, c.customer_name, c.loyalty_status, l.country, l.city,
       p.product_name, p.category, m.promotion_name, m.discount_rate, r.rating,
       s.method AS shipping_method, s.cost AS shipping_cost
FROM fact_sales f
LEFT JOIN (SELECT DISTINCT customer_id, customer_name, loyalty_status FROM dim_customer) c
       ON f.customer_id = c.customer_id
LEFT JOIN (SELECT DISTINCT location_id, country, city FROM dim_location) l ON f.location_id = l.location_id
LEFT JOIN (SELECT DISTINCT product_id, product_name, category FROM dim_product) p ON f.product_id = p.product_id
LEFT JOIN (SELECT DISTINCT promotion_id, promotion_name, discount_rate FROM dim_promotion) m
       ON f.promotion_id = m.promotion_id
LEFT JOIN (SELECT DISTINCT review_id, rating FROM dim_review) r ON f.review_id = r.review_id
LEFT JOIN (SELECT DISTINCT shipping_id, method, cost FROM dim_shipping) s ON f.shipping_id = s.shipping_id"""

REVIEW_RATING_BY_PRODUCT_SQL = STAR_CTES + """
, r AS (SELECT DISTINCT review_id, product_id, rating FROM dim_review WHERE review_id IS NOT NULL),
per AS (SELECT product_id, COUNT(*) AS reviews, COUNT(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS rated,
               SUM(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS rating_sum,
               COUNT(*) FILTER (WHERE rating IS NOT NULL AND NOT rating BETWEEN 1 AND 5) AS out_of_range
        FROM r GROUP BY product_id),
pairs AS (SELECT DISTINCT product_id, product_name FROM dim_product)
SELECT l.product_name, CAST(SUM(reviews) AS BIGINT) AS reviews, CAST(SUM(rated) AS BIGINT) AS rated_reviews,
       CAST(SUM(rating_sum) AS DOUBLE) / NULLIF(CAST(SUM(rated) AS DOUBLE), 0) AS avg_rating,
       CAST(SUM(out_of_range) AS BIGINT) AS out_of_range_ratings
FROM per LEFT JOIN pairs l ON per.product_id = l.product_id
GROUP BY l.product_name"""

PROFIT_COST_RECONCILIATION_SQL = STAR_CTES + """
, pc AS (
    SELECT q.product_id, q.total_quantity, q.total_quantity * p.unit_price - q.total_quantity * p.unit_cost AS p
    FROM (SELECT product_id, SUM(quantity) AS total_quantity FROM fact_sales GROUP BY product_id) q
    JOIN dim_product p ON q.product_id = p.product_id),
f AS (SELECT product_id, SUM(quantity) AS fact_units, SUM(CAST(total_profit AS DECIMAL(24,6))) AS fact_profit
      FROM fact_sales GROUP BY product_id),
r AS (SELECT product_id, COUNT(*) AS rollup_rows, SUM(total_quantity) AS rollup_units,
             SUM(CAST(p AS DECIMAL(24,6))) AS rollup_profit FROM pc GROUP BY product_id)
SELECT COALESCE(f.product_id, r.product_id) AS product_id, CAST(COALESCE(r.rollup_rows, 0) AS BIGINT) AS rollup_rows,
       CAST(f.fact_units AS BIGINT) AS fact_units, CAST(r.rollup_units AS BIGINT) AS rollup_units,
       CAST(f.fact_profit AS DOUBLE) AS fact_profit, CAST(r.rollup_profit AS DOUBLE) AS rollup_profit,
       CAST(COALESCE(r.rollup_profit, 0) - COALESCE(f.fact_profit, 0) AS DOUBLE) AS profit_gap
FROM f FULL JOIN r ON f.product_id = r.product_id
WHERE f.fact_units IS DISTINCT FROM r.rollup_units OR f.fact_profit IS DISTINCT FROM r.rollup_profit"""

# --- incremental runs, key merges and rebuilds -------------------------------------

_STAR_TABLES = ["dim_customer", "dim_location", "dim_product", "dim_promotion", "dim_review", "dim_shipping",
                "fact_sales", "dim_profit_cost"]
_DIM_KEYS = [("dim_customer", "customer_id"), ("dim_location", "location_id"), ("dim_product", "product_id"),
             ("dim_promotion", "promotion_id"), ("dim_review", "review_id"), ("dim_shipping", "shipping_id")]

# The later deliveries as staged sales (delivery numbers dropped).
_INC_RAW = "\ninc_raw AS (SELECT * EXCLUDE (batch_no) FROM raw_sales_increment)"


def _above_mark(name: str, delta: str, stored: str, key: str) -> str:
    return f"""
{name} AS (
    SELECT * FROM {delta}
    WHERE {key} IS NOT NULL
      AND ({key} > (SELECT MAX({key}) FROM {stored}) OR (SELECT MAX({key}) FROM {stored}) IS NULL)
)"""


def _counts(prefix: str) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM {prefix}{t}" for t in _STAR_TABLES)


_refreshed = "".join(
    "," + _above_mark(f"new_{t}", f"inc_{t}", t, k) + f",\nref_{t} AS (SELECT * FROM {t} UNION ALL SELECT * FROM new_{t})"
    for t, k in _DIM_KEYS)

# The star after one high-water-mark run of all deliveries over the star of raw_sales.
INCREMENTAL_CTES = (
    STAR_CTES + "," + _INC_RAW + "," + _elements("inc_raw", "inc_") + "," + _dims("inc_") + _refreshed
    + "," + _fact("inc_fact", "inc_raw", "ref_dim_product")
    + "," + _above_mark("new_fact", "inc_fact", "fact_sales", "sale_id")
    + ",\nref_fact_sales AS (SELECT * FROM fact_sales UNION ALL SELECT * FROM new_fact)"
    + "," + _profit_cost("ref_dim_profit_cost", "ref_fact_sales", "ref_dim_product")
)

REFRESH_STAR_INCREMENTAL_SQL = INCREMENTAL_CTES + "\n" + _counts("ref_")
DIM_CUSTOMER_INCREMENTAL_SQL = INCREMENTAL_CTES + "\nSELECT * FROM ref_dim_customer"
DIM_LOCATION_INCREMENTAL_SQL = INCREMENTAL_CTES + "\nSELECT * FROM ref_dim_location"
DIM_PRODUCT_INCREMENTAL_SQL = INCREMENTAL_CTES + "\nSELECT * FROM ref_dim_product"
DIM_PROMOTION_INCREMENTAL_SQL = INCREMENTAL_CTES + "\nSELECT * FROM ref_dim_promotion"
DIM_REVIEW_INCREMENTAL_SQL = INCREMENTAL_CTES + "\nSELECT * FROM ref_dim_review"
DIM_SHIPPING_INCREMENTAL_SQL = INCREMENTAL_CTES + "\nSELECT * FROM ref_dim_shipping"
FACT_SALES_INCREMENTAL_SQL = INCREMENTAL_CTES + "\nSELECT * FROM ref_fact_sales"

# The star rebuilt in full from raw_sales and every delivery.
_ALL_CTES = (
    ",\nall_raw AS (SELECT * FROM raw_sales UNION ALL SELECT * EXCLUDE (batch_no) FROM raw_sales_increment),"
    + _elements("all_raw", "all_") + "," + _dims("all_") + "," + _fact("all_fact_sales", "all_raw", "all_dim_product")
    + "," + _profit_cost("all_dim_profit_cost", "all_fact_sales", "all_dim_product")
)

REBUILD_STAR_FROM_ALL_DELIVERIES_SQL = STAR_CTES + _ALL_CTES + "\n" + _counts("all_")

FULL_VS_INCREMENTAL_DIFF_SQL = INCREMENTAL_CTES + _ALL_CTES + """,
f AS (SELECT sale_id, COUNT(*) AS n, SUM(CAST(total_profit AS DECIMAL(24,6))) AS p
      FROM all_fact_sales WHERE sale_id IS NOT NULL GROUP BY sale_id),
i AS (SELECT sale_id, COUNT(*) AS n, SUM(CAST(total_profit AS DECIMAL(24,6))) AS p
      FROM ref_fact_sales WHERE sale_id IS NOT NULL GROUP BY sale_id)
SELECT COALESCE(f.sale_id, i.sale_id) AS sale_id, CAST(COALESCE(f.n, 0) AS BIGINT) AS full_rows,
       CAST(COALESCE(i.n, 0) AS BIGINT) AS incremental_rows, CAST(f.p AS DOUBLE) AS full_profit,
       CAST(i.p AS DOUBLE) AS incremental_profit
FROM f FULL JOIN i ON f.sale_id = i.sale_id
WHERE COALESCE(f.n, 0) <> COALESCE(i.n, 0) OR f.p IS DISTINCT FROM i.p"""


def _merge(name: str, stored: str, delta: str, key: str) -> str:
    return f"""
{name}_delta AS (SELECT DISTINCT * FROM {delta}),
{name}_counts AS (SELECT {key}, COUNT(*) AS n FROM {name}_delta WHERE {key} IS NOT NULL GROUP BY {key}),
{name}_accepted AS (SELECT d.* FROM {name}_delta d JOIN {name}_counts c ON d.{key} = c.{key} AND c.n = 1),
{name} AS (
    SELECT * FROM {stored} s WHERE s.{key} IS NULL OR s.{key} NOT IN (SELECT {key} FROM {name}_accepted)
    UNION ALL SELECT * FROM {name}_accepted
),
{name}_rejected AS (SELECT COUNT(*) AS n FROM {name}_counts WHERE n > 1)"""


# The star after merging all deliveries by key into the star of raw_sales.
MERGE_CTES = (
    STAR_CTES + "," + _INC_RAW + "," + _elements("inc_raw", "inc_") + "," + _dims("inc_")
    + "".join("," + _merge(f"m_{t}", t, f"inc_{t}", k) for t, k in _DIM_KEYS)
    + "," + _fact("inc_m_fact", "inc_raw", "m_dim_product")
    + "," + _merge("m_fact_sales", "fact_sales", "inc_m_fact", "sale_id")
    + "," + _profit_cost("m_dim_profit_cost", "m_fact_sales", "m_dim_product")
)

DIM_CUSTOMER_UPSERT_SQL = MERGE_CTES + "\nSELECT * FROM m_dim_customer"
FACT_SALES_UPSERT_SQL = MERGE_CTES + "\nSELECT * FROM m_fact_sales"
UPSERT_STAR_BY_KEY_SQL = MERGE_CTES + "\n" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT COUNT(*) FROM m_{t}) AS BIGINT) AS rows, "
    + (f"CAST((SELECT n FROM m_{t}_rejected) AS BIGINT)" if t != "dim_profit_cost" else "CAST(0 AS BIGINT)")
    + " AS rejected_keys" for t in _STAR_TABLES)

QUALITY_GATED_REFRESH_SQL = INCREMENTAL_CTES + "," + _profit_cost("dim_profit_cost", "fact_sales", "dim_product") + _KEYED + """
, per_key AS (SELECT table_name, k, COUNT(*) AS n FROM keyed GROUP BY table_name, k),
failures AS (
    SELECT COUNT(*) FILTER (WHERE k IS NOT NULL AND n > 1) + COALESCE(SUM(n) FILTER (WHERE k IS NULL), 0) AS f
    FROM per_key
    UNION ALL SELECT COUNT(*) FILTER (WHERE quantity < 0) FROM fact_sales
),
gate AS (SELECT SUM(f) = 0 AS ok FROM failures),
stored_counts AS (""" + _counts("") + """),
ref_counts AS (""" + _counts("ref_") + """)
SELECT s.table_name, CASE WHEN (SELECT ok FROM gate) THEN r.rows ELSE s.rows END AS rows,
       (SELECT ok FROM gate) AS refreshed
FROM stored_counts s JOIN ref_counts r ON s.table_name = r.table_name"""


def _step(prev: str, source: str, inp: str, out: str) -> str:
    """One high-water-mark run of ``source`` over the star named ``prev*``, giving ``out*``."""
    text = _elements(source, inp) + "," + _dims(inp)
    for t, k in _DIM_KEYS:
        text += ("," + _above_mark(f"{out}new_{t}", f"{inp}{t}", f"{prev}{t}", k)
                 + f",\n{out}{t} AS (SELECT * FROM {prev}{t} UNION ALL SELECT * FROM {out}new_{t})")
    text += ("," + _fact(f"{inp}fact", source, f"{out}dim_product")
             + "," + _above_mark(f"{out}new_fact", f"{inp}fact", f"{prev}fact_sales", "sale_id")
             + f",\n{out}fact_sales AS (SELECT * FROM {prev}fact_sales UNION ALL SELECT * FROM {out}new_fact)")
    return text


# Deliveries 1 to 4 applied one after another, each above the marks left by the one before.
STREAM_CTES = STAR_CTES + "".join(
    f",\nb{b}_raw AS (SELECT * EXCLUDE (batch_no) FROM raw_sales_increment WHERE batch_no = {b}),"
    + _step("" if b == 1 else f"s{b - 1}_", f"b{b}_raw", f"b{b}_in_", f"s{b}_") for b in range(1, 5)
) + "," + _profit_cost("s4_dim_profit_cost", "s4_fact_sales", "s4_dim_product")

REFRESH_STAR_STREAM_SQL = STREAM_CTES + "\n" + _counts("s4_")

STREAM_PROFIT_BY_CATEGORY_SQL = STREAM_CTES + """,
pairs AS (SELECT DISTINCT product_id, category FROM s4_dim_product),
s4_grand AS (SELECT SUM(CAST(total_profit AS DECIMAL(24,6))) AS p FROM s4_fact_sales)
SELECT l.category, CAST(SUM(CAST(f.total_profit AS DECIMAL(24,6))) AS DOUBLE) AS total_profit,
       CAST(SUM(CAST(f.total_profit AS DECIMAL(24,6))) AS DOUBLE)
           / NULLIF(CAST((SELECT p FROM s4_grand) AS DOUBLE), 0) AS profit_share
FROM s4_fact_sales f LEFT JOIN pairs l ON f.product_id = l.product_id
GROUP BY l.category"""

# --- filtered sheets, time grains, trend ---------------------------------------------

PROFIT_BY_CATEGORY_CROSS_FILTERED_SQL = STAR_CTES + """
, pairs AS (SELECT DISTINCT product_id, category FROM dim_product),
passing AS (SELECT * FROM fact_sales f WHERE EXISTS (
    SELECT 1 FROM dim_customer c WHERE c.customer_id = f.customer_id AND c.customer_name = 'Walk-in Customer'))
SELECT l.category, CAST(SUM(CAST(f.total_profit AS DECIMAL(24,6))) AS DOUBLE) AS total_profit,
       CAST(SUM(CAST(f.total_profit AS DECIMAL(24,6))) AS DOUBLE) / NULLIF(CAST((SELECT p FROM grand) AS DOUBLE), 0)
           AS profit_share
FROM passing f LEFT JOIN pairs l ON f.product_id = l.product_id
GROUP BY l.category"""


def _kpi_filtered(value: str, cast: str, name: str, latest: str, previous: str, cond: str) -> str:
    short = name.replace("total_", "")
    return STAR_CTES + f"""
, m AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, {value} AS v
        FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY 1),
y AS (SELECT MAX(year(month)) AS y FROM m),
h AS (SELECT SUM(v) FILTER (WHERE year(month) = (SELECT y FROM y)) AS cur,
             SUM(v) FILTER (WHERE year(month) = (SELECT y FROM y) - 1) AS prev FROM m),
c AS (SELECT cur, prev, (CAST(cur AS DOUBLE) - CAST(prev AS DOUBLE)) / NULLIF(CAST(prev AS DOUBLE), 0) AS pct FROM h),
passing AS (SELECT * FROM fact_sales f WHERE {cond}),
pm AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, {value} AS v
       FROM passing WHERE sale_date IS NOT NULL GROUP BY 1),
py AS (SELECT CAST(MAX(year(sale_date)) AS INTEGER) AS y FROM passing)
SELECT month, CAST(v AS {cast}) AS {name}, (SELECT y FROM py) AS latest_year,
       CAST(cur AS {cast}) AS {latest}, CAST(prev AS {cast}) AS {previous}, pct AS pct_change_{short},
       COALESCE(CASE WHEN cur > prev THEN pct END, 0.0) AS pct_change_{short}_positive,
       COALESCE(CASE WHEN cur < prev THEN pct END, 0.0) AS pct_change_{short}_negative
FROM pm, c WHERE year(month) = (SELECT y FROM y)"""


ORDER_KPI_FILTERED_SQL = _kpi_filtered(
    "SUM(quantity)", "BIGINT", "units", "latest_year_units", "previous_year_units",
    "EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = f.product_id AND p.category = 'Kitchen')")
PROFIT_KPI_FILTERED_SQL = _kpi_filtered(
    "SUM(CAST(total_profit AS DECIMAL(24,6)))", "DOUBLE", "total_profit", "latest_year_profit",
    "previous_year_profit",
    "EXISTS (SELECT 1 FROM dim_location l WHERE l.location_id = f.location_id AND l.country = 'Germany')")

PROFIT_BY_PERIOD_SQL = STAR_CTES + """
, d AS (SELECT CAST(sale_date AS DATE) AS day, SUM(CAST(total_profit AS DECIMAL(24,6))) AS p
        FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY 1)
SELECT 'week' AS grain, CAST(date_trunc('week', day) AS DATE) AS period_start, CAST(SUM(p) AS DOUBLE) AS total_profit
FROM d GROUP BY 2
UNION ALL SELECT 'quarter', CAST(date_trunc('quarter', day) AS DATE), CAST(SUM(p) AS DOUBLE) FROM d GROUP BY 2
UNION ALL SELECT 'year', CAST(date_trunc('year', day) AS DATE), CAST(SUM(p) AS DOUBLE) FROM d GROUP BY 2"""

KPI_SERIES_ENDPOINTS_SQL = STAR_CTES + """
, m AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, SUM(quantity) AS units,
               SUM(CAST(total_profit AS DECIMAL(24,6))) AS profit
        FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY 1),
s AS (SELECT * FROM m WHERE year(month) = (SELECT MAX(year(month)) FROM m))
SELECT 'units' AS series, (SELECT MIN(month) FROM s) AS first_month,
       (SELECT CAST(units AS DOUBLE) FROM s ORDER BY month LIMIT 1) AS first_value,
       (SELECT MAX(month) FROM s) AS last_month,
       (SELECT CAST(units AS DOUBLE) FROM s ORDER BY month DESC LIMIT 1) AS last_value
WHERE EXISTS (SELECT 1 FROM s)
UNION ALL
SELECT 'profit', (SELECT MIN(month) FROM s), (SELECT CAST(profit AS DOUBLE) FROM s ORDER BY month LIMIT 1),
       (SELECT MAX(month) FROM s), (SELECT CAST(profit AS DOUBLE) FROM s ORDER BY month DESC LIMIT 1)
WHERE EXISTS (SELECT 1 FROM s)"""

_DAILY = """
, d AS (SELECT CAST(sale_date AS DATE) AS day, CAST(SUM(CAST(total_profit AS DECIMAL(24,6))) AS DOUBLE) AS y
        FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY 1),
pts AS (SELECT CAST(day - DATE '1970-01-01' AS DOUBLE) AS x, y FROM d WHERE y IS NOT NULL),
line AS (SELECT CAST(COUNT(*) AS BIGINT) AS points, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
                CASE WHEN var_pop(y) > 0 AND var_pop(x) > 0 THEN regr_r2(y, x) END AS r_squared FROM pts)"""

PROFIT_TREND_LINE_SQL = STAR_CTES + _DAILY + "\nSELECT * FROM line"
PROFIT_OVER_TIME_SQL = STAR_CTES + _DAILY + """
SELECT day, y AS total_profit,
       (SELECT intercept FROM line) + (SELECT slope FROM line) * CAST(day - DATE '1970-01-01' AS DOUBLE) AS trend_profit
FROM d"""

# --- saved views, row by row ----------------------------------------------------------

_VIEW_ROWS = """
, sel AS (SELECT DISTINCT view_id, field, member FROM saved_views WHERE field IS NOT NULL),
need AS (SELECT view_id, COUNT(DISTINCT field) AS n FROM sel GROUP BY view_id),
names AS (SELECT view_id, MIN(view_name) AS view_name FROM saved_views GROUP BY view_id),
fr AS (SELECT row_number() OVER () AS rid, * FROM fact_sales),
labels AS (
    SELECT f.rid, 'category' AS field, d.category AS label FROM fr f
        LEFT JOIN (SELECT DISTINCT product_id, category FROM dim_product) d ON f.product_id = d.product_id
    UNION ALL
    SELECT f.rid, 'product_name', d.product_name FROM fr f
        LEFT JOIN (SELECT DISTINCT product_id, product_name FROM dim_product) d ON f.product_id = d.product_id
    UNION ALL
    SELECT f.rid, 'country', d.country FROM fr f
        LEFT JOIN (SELECT DISTINCT location_id, country FROM dim_location) d ON f.location_id = d.location_id
    UNION ALL
    SELECT f.rid, 'customer_name', d.customer_name FROM fr f
        LEFT JOIN (SELECT DISTINCT customer_id, customer_name FROM dim_customer) d ON f.customer_id = d.customer_id
    UNION ALL
    SELECT rid, 'kpi_month', strftime(sale_date, '%Y-%m') FROM fr
),
hits AS (SELECT DISTINCT l.rid, s.view_id, s.field FROM labels l JOIN sel s
         ON l.field = s.field AND l.label IS NOT DISTINCT FROM s.member),
passing AS (
    SELECT h.rid, h.view_id FROM hits h GROUP BY h.rid, h.view_id
    HAVING COUNT(*) = (SELECT n FROM need WHERE need.view_id = h.view_id)
    UNION ALL
    SELECT fr.rid, names.view_id FROM fr, names WHERE names.view_id NOT IN (SELECT view_id FROM need)
)"""

SAVED_VIEW_TOTALS_SQL = STAR_CTES + _VIEW_ROWS + """
, t AS (SELECT p.view_id, SUM(CAST(f.total_profit AS DECIMAL(24,6))) AS total_profit, SUM(f.quantity) AS units
        FROM passing p JOIN fr f ON p.rid = f.rid GROUP BY p.view_id)
SELECT n.view_id, n.view_name, CAST(t.total_profit AS DOUBLE) AS total_profit, CAST(t.units AS BIGINT) AS units,
       CAST(t.total_profit AS DOUBLE) / NULLIF(CAST((SELECT p FROM grand) AS DOUBLE), 0) AS profit_share
FROM names n LEFT JOIN t ON n.view_id = t.view_id"""

SAVED_VIEW_CATEGORY_SHARES_SQL = STAR_CTES + _VIEW_ROWS + """
SELECT p.view_id, l.label AS category, CAST(SUM(CAST(f.total_profit AS DECIMAL(24,6))) AS DOUBLE) AS total_profit,
       CAST(SUM(CAST(f.total_profit AS DECIMAL(24,6))) AS DOUBLE) / NULLIF(CAST((SELECT p FROM grand) AS DOUBLE), 0)
           AS profit_share
FROM passing p JOIN fr f ON p.rid = f.rid JOIN labels l ON l.rid = f.rid AND l.field = 'category'
GROUP BY p.view_id, l.label"""

BUILD_STAR_FULL_SQL = STAR_CTES + "," + _profit_cost("dim_profit_cost", "fact_sales", "dim_product") + "\n" + _counts("")

FORMATTED_KPI_LABELS_SQL = STAR_CTES + """
, m AS (SELECT year(sale_date) AS y, SUM(quantity) AS units, SUM(CAST(total_profit AS DECIMAL(24,6))) AS profit
        FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY 1),
h AS (SELECT CAST((SELECT p FROM grand) AS DOUBLE) AS total_profit,
             CAST(SUM(profit) FILTER (WHERE y = (SELECT MAX(y) FROM m)) AS DOUBLE) AS cur_p,
             CAST(SUM(profit) FILTER (WHERE y = (SELECT MAX(y) FROM m) - 1) AS DOUBLE) AS prev_p,
             CAST(SUM(units) FILTER (WHERE y = (SELECT MAX(y) FROM m)) AS DOUBLE) AS cur_u,
             CAST(SUM(units) FILTER (WHERE y = (SELECT MAX(y) FROM m) - 1) AS DOUBLE) AS prev_u FROM m),
v AS (
    SELECT 'total_profit' AS measure, total_profit AS value FROM h UNION ALL
    SELECT 'latest_year_profit', cur_p FROM h UNION ALL
    SELECT 'previous_year_profit', prev_p FROM h UNION ALL
    SELECT 'pct_change_profit', (cur_p - prev_p) / NULLIF(prev_p, 0) FROM h UNION ALL
    SELECT 'pct_change_units', (cur_u - prev_u) / NULLIF(prev_u, 0) FROM h
)
SELECT measure, value,
       CASE WHEN value IS NULL THEN NULL
            WHEN measure LIKE 'pct_%' THEN format('{:,.2f}', round(value * 100, 2)) || '%'
            WHEN value < 0 THEN '- €' || format('{:,.2f}', round(abs(value), 2))
            ELSE ' €' || format('{:,.2f}', round(value, 2)) END AS label
FROM v"""

DISCOUNT_AND_SHIPPING_EXPOSURE_SQL = STAR_CTES + """
, per AS (SELECT promotion_id, shipping_id, COUNT(*) AS sales,
                 SUM(CAST(total_revenue AS DECIMAL(24,6))) AS revenue, SUM(CAST(total_profit AS DECIMAL(24,6))) AS profit
          FROM fact_sales GROUP BY promotion_id, shipping_id),
ship AS (SELECT shipping_id, AVG(cost) AS unit_shipping
         FROM (SELECT DISTINCT shipping_id, cost FROM dim_shipping WHERE shipping_id IS NOT NULL) GROUP BY shipping_id),
versions AS (SELECT DISTINCT promotion_id, promotion_name, discount_rate FROM dim_promotion),
j AS (SELECT v.promotion_name, per.sales, per.revenue, per.profit,
             CAST(CAST(per.revenue AS DOUBLE) * COALESCE(v.discount_rate, 0.0) AS DECIMAL(24,6)) AS discount,
             CAST(per.sales * COALESCE(s.unit_shipping, 0.0) AS DECIMAL(24,6)) AS ship
      FROM per LEFT JOIN ship s ON per.shipping_id = s.shipping_id
               LEFT JOIN versions v ON per.promotion_id = v.promotion_id)
SELECT promotion_name, CAST(SUM(sales) AS BIGINT) AS sales, CAST(SUM(revenue) AS DOUBLE) AS total_revenue,
       CAST(SUM(discount) AS DOUBLE) AS discount_amount, CAST(SUM(ship) AS DOUBLE) AS shipping_cost,
       CAST(SUM(profit) AS DOUBLE) AS total_profit, CAST(SUM(profit) - SUM(discount) - SUM(ship) AS DOUBLE) AS net_profit
FROM j GROUP BY promotion_name"""

# --- staging landed CSV lines -------------------------------------------------------

_FIELD = '"(?:[^"]|"")*"|[^,"]*'
_RAW_NAMES = ["sale_id", "quantity", "sale_date", "location_id", "customer_id", "product_id", "promotion_id",
              "shipping_id", "review_id", "customer", "location", "product", "promotion", "review", "shipping",
              "payment"]


def _cell(i: int) -> str:
    """Field i (1-based) of a well-formed line, unquoted; an empty unquoted field is NULL."""
    f = f"fields[{i}]"
    return (f"CASE WHEN {f} = '' THEN NULL WHEN starts_with({f}, '\"') "
            f"THEN replace({f}[2:length({f}) - 1], '\"\"', '\"') ELSE {f} END")


def _staged_int(i: int) -> str:
    return f"CASE WHEN regexp_full_match(c{i}, '-?[0-9]+') THEN TRY_CAST(c{i} AS BIGINT) END"


_STAGE_CTES = f"""
, lz_data AS (
    SELECT DISTINCT file_name, line_no, line FROM landing_lines WHERE line_no > 1 AND line <> ''
),
lz_shaped AS (
    SELECT *, (length(line) - length(replace(line, '"', ''))) % 2 = 1 AS unbalanced,
           regexp_full_match(line, '(?:{_FIELD})(?:,(?:{_FIELD})){{15}}') AS well_formed,
           CASE WHEN regexp_full_match(line, '(?:{_FIELD})(?:,(?:{_FIELD})){{15}}')
                THEN regexp_extract_all(',' || line, ',({_FIELD})', 1) END AS fields
    FROM lz_data
),
lz_cells AS (
    SELECT file_name, line_no, unbalanced, well_formed, {", ".join(f"{_cell(i)} AS c{i}" for i in range(1, 17))}
    FROM lz_shaped
),
lz_typed AS (
    SELECT *, {", ".join(f"{_staged_int(i)} AS t{i}" for i in (1, 2, 4, 5, 6, 7, 8, 9))},
           CASE WHEN regexp_full_match(c3, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-5][0-9]:[0-5][0-9]')
                THEN CAST(TRY_STRPTIME(c3, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS t3
    FROM lz_cells
),
lz_parsed AS (
    SELECT *, NOT unbalanced AND well_formed
              AND {" AND ".join(f"(c{i} IS NULL OR t{i} IS NOT NULL)" for i in (1, 2, 3, 4, 5, 6, 7, 8, 9))} AS accepted
    FROM lz_typed
),
lz_staged AS (
    SELECT file_name, line_no, {", ".join(f"t{i} AS {n}" for i, n in zip(range(1, 10), _RAW_NAMES))},
           {", ".join(f"c{i} AS {n}" for i, n in zip(range(10, 17), _RAW_NAMES[9:]))}
    FROM lz_parsed WHERE accepted
)"""

STAGE_SALES_FILES_SQL = "WITH lz_start AS (SELECT 1)" + _STAGE_CTES + "\nSELECT * FROM lz_staged"

VALIDATE_STAGED_LOAD_SQL = "WITH lz_start AS (SELECT 1)" + _STAGE_CTES + """
, stats AS (
    SELECT p.file_name, COUNT(*) AS data_lines, COUNT(*) FILTER (WHERE accepted) AS loaded_rows,
           SUM(CASE WHEN accepted THEN """ + " + ".join(
    f"(CASE WHEN c{i} IS NOT NULL AND NOT json_valid(c{i}) THEN 1 ELSE 0 END)" for i in range(10, 17)) + """
               ELSE 0 END) AS bad_nested_cells,
           COUNT(*) FILTER (WHERE accepted AND c1 IS NULL) AS null_sale_ids
    FROM lz_parsed p GROUP BY p.file_name
),
files AS (SELECT DISTINCT file_name FROM landing_lines)
SELECT f.file_name, CAST(COALESCE(data_lines, 0) AS BIGINT) AS data_lines,
       CAST(COALESCE(loaded_rows, 0) AS BIGINT) AS loaded_rows,
       CAST(COALESCE(data_lines, 0) - COALESCE(loaded_rows, 0) AS BIGINT) AS rejected_lines,
       CAST(COALESCE(bad_nested_cells, 0) AS BIGINT) AS bad_nested_cells,
       CAST(COALESCE(null_sale_ids, 0) AS BIGINT) AS null_sale_ids,
       COALESCE(data_lines, 0) - COALESCE(loaded_rows, 0) = 0 AND COALESCE(bad_nested_cells, 0) = 0
           AND COALESCE(null_sale_ids, 0) = 0 AS passed
FROM files f LEFT JOIN stats s ON f.file_name = s.file_name"""

LANDING_TO_STAR_SQL = (
    STAR_CTES + _STAGE_CTES
    + ",\nstaged_raw AS (SELECT * EXCLUDE (file_name, line_no) FROM lz_staged),"
    + _step("", "staged_raw", "lt_in_", "lt_")
    + "," + _profit_cost("lt_dim_profit_cost", "lt_fact_sales", "lt_dim_product")
    + "\n" + _counts("lt_")
)

# The star before and after each of the four deliveries.
_RUNS = ["", "s1_", "s2_", "s3_", "s4_"]

_HEADLINE = """
SELECT {run} AS run_no, {batch} AS batch_no, CAST(y AS INT) AS latest_year, CAST(units AS BIGINT) AS latest_year_units,
       CAST(units0 AS BIGINT) AS previous_year_units, (units - units0) / NULLIF(CAST(units0 AS DOUBLE), 0) AS pct_change_units,
       profit AS latest_year_profit, profit0 AS previous_year_profit, (profit - profit0) / NULLIF(profit0, 0) AS pct_change_profit
FROM (SELECT MAX(y) AS y, SUM(quantity) FILTER (WHERE year(sale_date) = y) AS units,
             SUM(quantity) FILTER (WHERE year(sale_date) = y - 1) AS units0,
             CAST(SUM(CAST(total_profit AS DECIMAL(24,6))) FILTER (WHERE year(sale_date) = y) AS DOUBLE) AS profit,
             CAST(SUM(CAST(total_profit AS DECIMAL(24,6))) FILTER (WHERE year(sale_date) = y - 1) AS DOUBLE) AS profit0
      FROM {fact}, (SELECT MAX(year(sale_date)) AS y FROM {fact}))"""

KPI_AFTER_EACH_DELIVERY_SQL = STREAM_CTES + "\nUNION ALL ".join(
    _HEADLINE.format(run=run, batch=run or "CAST(NULL AS INT)", fact=f"{prefix}fact_sales") for run, prefix in enumerate(_RUNS))

NIGHTLY_LOAD_HISTORY_SQL = (
    STREAM_CTES + "".join("," + _profit_cost(f"{p}dim_profit_cost", f"{p}fact_sales", f"{p}dim_product") for p in _RUNS[:4])
    + _STAGE_CTES + ",\nstaged_raw AS (SELECT * EXCLUDE (file_name, line_no) FROM lz_staged),"
    + _step("s4_", "staged_raw", "lt_in_", "lt_") + "," + _profit_cost("lt_dim_profit_cost", "lt_fact_sales", "lt_dim_product")
    + ",\nruns AS (" + "\nUNION ALL ".join(
        f"SELECT {run} AS run_no, * FROM ({_counts(prefix)}) UNION ALL SELECT {run}, 'staged_sales', {staged}"
        for run, prefix, staged in [*[(run, prefix, 0) for run, prefix in enumerate(_RUNS)],
                                    *[(run, "lt_", "(SELECT COUNT(*) FROM lz_staged)") for run in (5, 6)]])
    + ")\nSELECT *, rows - LAG(rows, 1, 0) OVER (PARTITION BY table_name ORDER BY run_no) AS rows_added FROM runs")

PUBLISH_STAR_VIEWS_SQL = (
    STAR_CTES + _ALL_CTES + "," + _profit_cost("dim_profit_cost", "fact_sales", "dim_product")
    + "," + _profit_cost("later_dim_profit_cost", "fact_sales", "all_dim_product") + "\n" + "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{'table' if t == 'fact_sales' else 'view'}' AS kind, "
        f"(SELECT COUNT(*) FROM {t}) AS rows_before, (SELECT COUNT(*) FROM {later}) AS rows_after"
        for t, later in [*[(t, f"all_{t}") for t, _ in _DIM_KEYS], ("fact_sales", "fact_sales"),
                         ("dim_profit_cost", "later_dim_profit_cost")]))

DIMENSION_RELATIONSHIP_CHECK_SQL = INCREMENTAL_CTES + "\nUNION ALL ".join(f"""
SELECT '{t}' AS dimension, COUNT(*) FILTER (WHERE f.{k} IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE f.{k} IS NOT NULL AND n IS NULL) AS unmatched_rows, COUNT(*) FILTER (WHERE n = 1) AS single_rows,
       COUNT(*) FILTER (WHERE n > 1) AS ambiguous_rows, COUNT(DISTINCT f.{k}) FILTER (WHERE n IS NULL) AS unmatched_keys,
       COUNT(*) FILTER (WHERE f.{k} IS NOT NULL AND (n IS NULL OR n > 1)) = 0 AS passed
FROM ref_fact_sales f LEFT JOIN (SELECT {k}, COUNT(*) AS n FROM ref_{t} GROUP BY {k}) d ON f.{k} = d.{k}""" for t, k in _DIM_KEYS)

CUSTOMER_COHORT_RETENTION_SQL = STAR_CTES + """,
dated AS (SELECT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, total_profit FROM fact_sales
          WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
firsts AS (SELECT customer_id, MIN(month) AS cohort_month FROM dated GROUP BY 1),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since,
       COUNT(DISTINCT customer_id) AS customers, ANY_VALUE(cohort_size) AS cohort_size,
       COUNT(DISTINCT customer_id) / CAST(ANY_VALUE(cohort_size) AS DOUBLE) AS retention,
       CAST(SUM(CAST(total_profit AS DECIMAL(24,6))) AS DOUBLE) AS total_profit
FROM dated JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month"""
