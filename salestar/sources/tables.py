"""Reading source tables and storing built tables as Parquet folders.

A ``TableStore`` is one folder holding one Parquet folder per table.  The folder
must be on storage every executor can reach (the cluster's shared checkpoint
folder, an object store, HDFS): the store never uses machine-local paths itself.

Writes are replacements, appends or merges by key.  A replacement is complete before it
takes the table's place; the version it replaces moves to ``_replaced`` and stays there
until its owner clears it.

A table that takes merges is stored in ranges of its key, one folder for each.  A merge
reads and rewrites only the ranges that its delta falls in.  Spark finishes all of them
in a staging folder before it exchanges any.
"""

from __future__ import annotations

import logging
import posixpath
import tempfile
import uuid
from functools import cached_property

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.operators.incremental import Merge, upsert_by_key

log = logging.getLogger(__name__)

# A table stored by ranges of a key has a partition column with this prefix and the key's name.
RANGE_OF = "range_of_"
RANGE_KEYS = 1_000_000

# Columns of the staged sales table, in load order.
RAW_SALE_COLUMNS = [
    "sale_id", "quantity", "sale_date", "location_id", "customer_id", "product_id",
    "promotion_id", "shipping_id", "review_id",
]
RAW_NESTED_COLUMNS = ["customer", "location", "product", "promotion", "review", "shipping", "payment"]
RAW_COLUMNS = RAW_SALE_COLUMNS + RAW_NESTED_COLUMNS


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) inside ``folder``."""
    return posixpath.join(folder.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan a source table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    On a cluster the setting is required.  A local-mode session (one machine, so a
    local folder is shared by all its executor threads) without it gets a fresh
    scratch folder, which is then also its checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    folder = tempfile.mkdtemp(prefix="salestar-")
    log.warning("spark.checkpoint.dir is not set; using %s for this local session", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for the outputs of one job run."""
    return posixpath.join(shared_folder(spark).rstrip("/"), "salestar", f"{label}-{uuid.uuid4().hex[:12]}")


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing is stored there; other read errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class TableStore:
    """A folder of Parquet tables, addressed by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def exists(self, name: str) -> bool:
        return read_if_present(self.spark, self.path(name)) is not None

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        return df.drop(*[c for c in df.columns if c.startswith(RANGE_OF)])

    def range_key(self, name: str) -> str | None:
        """The key by whose ranges table ``name`` is stored, if any."""
        found = read_if_present(self.spark, self.path(name))
        columns = [c for c in found.columns if c.startswith(RANGE_OF)] if found is not None else []
        return columns[0].removeprefix(RANGE_OF) if columns else None

    def _write(self, df: DataFrame, path: str, mode: str, range_key: str | None) -> None:
        if range_key is None:
            df.write.mode(mode).parquet(path)
            return
        column = RANGE_OF + range_key
        ranged = df.withColumn(column, _range(range_key)).hint("rebalance", column)
        ranged.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)

    def replace(self, name: str, df: DataFrame, range_key: str | None = None) -> DataFrame:
        """Write ``df`` as the whole of table ``name``, replacing any earlier version; by ranges if a key is given.

        ``df`` may read the table itself.
        """
        run = uuid.uuid4().hex[:12]
        new = posixpath.join(self.root, "_new", f"{name}-{run}")
        self._write(df, new, "errorifexists", range_key)
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        table, old = path(self.path(name)), path(posixpath.join(self.root, "_replaced", f"{name}-{run}"))
        files = table.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if files.exists(table):
            files.mkdirs(old.getParent())
            _move(files, table, old)
        _move(files, path(new), table)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to table ``name`` (creating it if needed)."""
        self._write(df, self.path(name), "append", self.range_key(name))
        return self.read(name)

    def merge(self, name: str, delta: DataFrame, key: str) -> Merge:
        """Merge ``delta`` into table ``name`` by key; see ``upsert_by_key``.

        Only the ranges with accepted keys are read and rewritten.  A table that is not stored by ranges yet is
        rewritten as a whole, by ranges.  The returned rows are stored, so they can be read afterwards.
        """
        if self.range_key(name) != key:
            merge = upsert_by_key(self.read(name), delta, key)
            return Merge(self.replace(name, merge.merged, key), merge.accepted, merge.rejected)
        delta = delta.checkpoint()
        ranges = [row[0] for row in upsert_by_key(delta, delta, key).accepted.select(_range(key)).distinct().collect()]
        touched = self.spark.read.parquet(self.path(name)).where(F.col(RANGE_OF + key).isin(ranges)).drop(RANGE_OF + key)
        merge = upsert_by_key(touched, delta, key)
        self._write(merge.merged.checkpoint(), self.path(name), "overwrite", key)  # read in full before it is exchanged
        return Merge(self.read(name), merge.accepted, merge.rejected)

    @cached_property
    def _footers(self) -> SparkSession:
        """A session of its own in which Spark answers MIN and MAX from the footers of Parquet files."""
        session = self.spark.newSession()
        session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        session.conf.set("spark.sql.sources.useV1SourceList", "")
        return session

    def largest_key(self, name: str, key: str) -> int | None:
        """The largest non-NULL key of table ``name``, from file footers where these have it."""
        def largest(session: SparkSession) -> int | None:
            return session.read.parquet(self.path(name)).agg(F.max(key)).first()[0]
        try:
            return largest(self._footers)
        except (Py4JJavaError, PySparkException) as error:  # such as a file that holds NULL keys only
            log.info("reading %s of %s in full: %s", key, name, error)
            return largest(self.spark)


def _range(key: str) -> Column:
    return F.floor(F.col(key) / RANGE_KEYS)


def _move(files: JavaObject, source: JavaObject, target: JavaObject) -> None:
    """Rename a folder in a Hadoop file system, which reports a failure by its result."""
    if not files.rename(source, target):
        raise OSError(f"could not move {source} to {target}")
