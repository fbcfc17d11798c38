"""Shared fixtures: one local Spark session, the test-data folder and row builders."""

from __future__ import annotations

import json
import math
import os
import sys
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import DataFrame, SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

RAW_SCHEMA = (
    "sale_id bigint, quantity bigint, sale_date timestamp_ntz, location_id bigint, customer_id bigint, "
    "product_id bigint, promotion_id bigint, shipping_id bigint, review_id bigint, customer string, "
    "location string, product string, promotion string, review string, shipping string, payment string"
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (SparkSession.builder.master("local[*]").appName("salestar-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="salestar-tests-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 test tables."""
    return os.environ["TEST_DATA_DIR"]


def cell(*objects) -> str:
    """A nested cell: a JSON array of the given objects."""
    return json.dumps(list(objects))


def sale(sale_id, quantity, when, location, customer, product, promotion=None, shipping=None, review=None,
         customer_cell=None, location_cell=None, product_cell=None, promotion_cell=None, review_cell=None,
         shipping_cell=None, payment_cell=None) -> tuple:
    """One raw sales row; ``when`` is 'yyyy-mm-dd' or a datetime or None."""
    if isinstance(when, str):
        when = datetime.strptime(when, "%Y-%m-%d")
    return (sale_id, quantity, when, location, customer, product, promotion, shipping, review,
            customer_cell, location_cell, product_cell, promotion_cell, review_cell, shipping_cell, payment_cell)


def raw_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_SCHEMA)


def approx_rows(rows, digits: int = 6) -> list[tuple]:
    """Rows with floats rounded, sorted with NULLs first, for order-insensitive comparison."""
    def norm(v):
        if isinstance(v, float) and not math.isnan(v):
            return round(v, digits)
        return v
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is not None, str(x)) for x in r))
