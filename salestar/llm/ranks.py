"""Positions of rows in a sorted table, computed without bringing a frequent key to one task.

Spark deals the rows out by ranges of all sort columns, so rows that share a key but differ in the later columns may lie
in several partitions. Every task numbers its own rows and reports its first and last key; these few reports, one for
each partition, then say where each partition begins and whether it goes on with the last key of the one before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from salestar.llm.frames import stored


def _differs(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Where two columns differ; NULL equals NULL."""
    unequal = pc.fill_null(pc.not_equal(left, right), False)
    return pc.or_(unequal, pc.xor(pc.is_null(left), pc.is_null(right))).to_numpy(zero_copy_only=False)


def _numbered(keys: list[str], kept: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number the sorted rows of a task, and end with one row that tells its size and its outer keys."""
    added = ["task", "place", "begin", "edge"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, count, begin, first, last, types = TaskContext.get().partitionId(), 0, 0, None, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(key) for key in keys]
            starts = np.zeros(batch.num_rows, dtype=bool)
            for key, column in enumerate(columns):
                starts[1:] |= _differs(column[1:], column[:-1])
                starts[0] |= last is not None and bool(_differs(column[:1], last[key])[0])
            place = np.arange(count, count + batch.num_rows)
            begins = np.maximum.accumulate(np.where(starts, place, begin))
            count, begin = count + batch.num_rows, int(begins[-1])
            first = first or [pa.concat_arrays([column[:1]]) for column in columns]
            last = [pa.concat_arrays([column[-1:]]) for column in columns]  # a copy, so that the batch can go
            key_type = pa.struct([(f"k{i}", column.type) for i, column in enumerate(columns)])
            edge_type = pa.struct([("rows", pa.int64()), ("begin", pa.int64()), ("first", key_type), ("last", key_type)])
            types = [batch.column(name).type for name in kept]
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in kept] + [pa.array(np.full(len(place), task, np.int32)), pa.array(place),
                                                         pa.array(begins), pa.nulls(len(place), edge_type)], kept + added)
        if count:
            names = list(key_type.names)
            edge = pa.StructArray.from_arrays(
                [pa.array([count]), pa.array([begin]), pa.StructArray.from_arrays(first, names),
                 pa.StructArray.from_arrays(last, names)], ["rows", "begin", "first", "last"])
            yield pa.RecordBatch.from_arrays([pa.nulls(1, kind) for kind in types] + [
                pa.array([task], pa.int32()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), edge], kept + added)

    return run


def ranked(df: DataFrame, keys: Sequence[str], ties: Sequence[str] = (), position: str = "position",
           start: str = "start", drop: Sequence[str] = (), hashes: Sequence[str] = ()) -> DataFrame:
    """Sort ``df`` by ``keys`` and then ``ties`` (ascending, NULL first) and add where every row stands.

    ``position`` counts the rows before a row, and ``start`` the rows before the first one with equal ``keys``: a number
    that equal keys share and different keys never do. Columns in ``drop`` are left out of the result, which is stored.
    Rows of one key are spread over tasks as far as they differ in ``ties``. An empty table gives an empty one.

    Spark samples the columns that it deals rows out by on the driver. For large keys, give columns with ``hashes`` of them,
    128 bits or more: rows are sorted by these first, and dealt out by them in place of the keys. The keys themselves are
    still compared, so different ones never share a ``start``.
    """
    kept = [field for field in df.schema if field.name not in drop]
    names = [field.name for field in kept]
    inner = df.select(*[F.col(name).alias(f"c{i}") for i, name in enumerate(df.columns)])
    short = {name: f"c{i}" for i, name in enumerate(df.columns)}
    order = [short[name] for name in (*hashes, *keys, *ties)]
    ranges = [short[name] for name in (*(hashes or keys), *ties)]
    key_type = StructType([StructField(f"k{i}", df.schema[key].dataType) for i, key in enumerate(keys)])
    schema = StructType([StructField(short[field.name], field.dataType) for field in kept] + [
        StructField("task", IntegerType()), StructField("place", LongType()), StructField("begin", LongType()),
        StructField("edge", StructType([StructField("rows", LongType()), StructField("begin", LongType()),
                                        StructField("first", key_type), StructField("last", key_type)]))])
    run = _numbered([short[key] for key in keys], [short[name] for name in names])
    rows = stored(inner.repartitionByRange(*ranges).sortWithinPartitions(*order).mapInArrow(run, schema))

    tasks = Window.orderBy("task")  # one row for each partition
    before = tasks.rowsBetween(Window.unboundedPreceding, -1)
    goes_on = F.coalesce(F.lag("last").over(tasks).eqNullSafe(F.col("first")) & (F.row_number().over(tasks) > 1), F.lit(False))
    edges = rows.filter("edge IS NOT NULL").select("task", "edge.*").select(
        "task", "begin", goes_on.alias("goes_on"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    own = F.when((F.col("begin") > 0) | ~F.col("goes_on"), F.col("offset") + F.col("begin"))
    edges = edges.withColumn("own", own).select(
        F.col("task").alias("edge_task"), "offset",
        F.when(F.col("goes_on"), F.last("own", ignorenulls=True).over(before)).otherwise(F.col("offset")).alias("carried"))
    placed = rows.filter("edge IS NULL").join(F.broadcast(edges), F.col("task") == F.col("edge_task"))
    return placed.select(*[F.col(short[name]).alias(name) for name in names],
                         (F.col("offset") + F.col("place")).alias(position),
                         F.when(F.col("begin") > 0, F.col("offset") + F.col("begin")).otherwise(F.col("carried")).alias(start))
