"""Keep a stored star current from deliveries read as a Structured Streaming source.

Deliveries are Parquet files in a folder, one or several for each delivery.  A
micro-batch takes all files that have arrived, so a delivery is never split between
two.  Inside ``foreachBatch`` each delivery (``batch_no``) is applied in ascending
order as one incremental refresh: dimensions, then the fact, then the per-product
rollup.  A NULL ``batch_no`` is a delivery of its own, and the first.

The checkpoint folder keeps the progress: Spark's own for each micro-batch, and
beside it a record of every delivery, written when its refresh is complete.  A job
that is stopped within a micro-batch goes on with the first delivery not recorded.

Replaying a delivery is harmless: every table only takes keys above its stored
maximum, and the maximum after a delivery is at least every key that delivery
added, so a replayed delivery adds nothing.  The job runs with
``trigger(availableNow=True)``: it processes what has arrived and stops, which
suits a scheduler; a long-running trigger works the same way.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from salestar.plans import reports
from salestar.plans.star import load_star, refresh_star
from salestar.sources.tables import TableStore, read_if_present

PUBLISHED_PROFIT_BY_CATEGORY = "published_profit_by_category"


def publish_profit_by_category(store: TableStore) -> None:
    """Recompute profit by category over the stored star and publish it."""
    report = reports.profit_by_category(load_star(store))
    store.replace(PUBLISHED_PROFIT_BY_CATEGORY, report)


def apply_deliveries(batch: DataFrame, store: TableStore, batch_column: str = "batch_no",
                     publish: Callable[[TableStore], None] | None = None, progress: str | None = None) -> list:
    """Refresh the star with each delivery of ``batch`` in ascending order, NULL first; returns those applied.

    ``progress`` is a folder that records the finished deliveries of this batch; they are skipped.
    """
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        finished = read_if_present(batch.sparkSession, progress) if progress else None
        done = {r[0] for r in finished.collect()} if finished is not None else set()
        found = {r[0] for r in batch.select(batch_column).distinct().collect()}
        numbers = sorted(found - done, key=lambda n: (n is not None, n))
        for n in numbers:
            delivery = batch.where(F.col(batch_column).eqNullSafe(n))
            refresh_star(delivery, store)
            if publish is not None:
                publish(store)
            if progress:
                row = batch.sparkSession.createDataFrame([(n,)], batch.select(batch_column).schema)
                row.coalesce(1).write.mode("append").parquet(progress)
        return numbers
    finally:
        batch.unpersist()


def refresh_star_stream(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                        publish: Callable[[TableStore], None] | None = None, batch_column: str = "batch_no") -> None:
    """Run the stream until every delivery that has arrived is applied.

    ``source`` is a folder of Parquet files or a pattern that matches files or folders.  With ``publish`` the report
    is published once before the first delivery.
    """
    deliveries = spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)
    if publish is not None:
        publish(store)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        apply_deliveries(df, store, batch_column, publish, posixpath.join(checkpoint, "deliveries", str(batch_id)))

    query = (deliveries.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
