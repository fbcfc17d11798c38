"""Session settings the plans are written for.

The jobs hint a broadcast only for one-row aggregates and for stored tables whose
rows they have counted: the product dimension, and the keys that saved views select.
They rely on adaptive query execution to

* broadcast any other join side only after its shuffle stage has run and its real
  size is known to be under ``spark.sql.adaptive.autoBroadcastJoinThreshold`` (label
  pairs, selected key sets), and otherwise keep a sort-merge join;
* split a skewed join partition (a house product in a large share of all sales when
  the product dimension is too large to broadcast, a shared walk-in account) into
  several tasks, even where that costs another shuffle;
* coalesce small shuffle partitions after aggregations that shrink the data.

``apply(builder)`` sets these on a ``SparkSession.Builder``; values already
configured by the cluster take precedence when passed in ``keep``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # Nested cells whose objects repeat a key are valid; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def apply(builder: SparkSession.Builder, keep: set[str] | None = None) -> SparkSession.Builder:
    """Add the settings to ``builder`` (except names in ``keep``)."""
    for name, value in SETTINGS.items():
        if not keep or name not in keep:
            builder = builder.config(name, value)
    return builder
