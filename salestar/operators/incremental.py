"""High-water-mark loads and key-based merges.

* ``above_high_water_mark`` keeps delta rows whose key is strictly greater than
  the largest key already stored.  An empty target (no non-NULL key) lets every
  non-NULL key through, and a NULL key never passes.  The mark is a scalar
  subquery, so the stored table is only read for its key column and the mark is
  computed once per run.
* ``upsert_by_key`` replaces every stored row of an accepted delta key and adds
  new keys.  Delta rows with a NULL key, and all rows of a key that carries more
  than one distinct delta row, are rejected rather than guessed at.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def max_key(target: DataFrame, key: str) -> DataFrame:
    """One row, one column ``max_key``: the largest non-NULL key, NULL if none."""
    return target.agg(F.max(F.col(key)).alias("max_key"))


def high_water_mark(target: DataFrame, key: str) -> Column:
    """The stored maximum key as a scalar-subquery column."""
    return max_key(target, key).scalar()


def above_high_water_mark(delta: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Rows of ``delta`` with ``key`` above the target's largest key."""
    k = F.col(key)
    # "key > mark" is NULL when the target holds no key yet, and then every key passes.
    return delta.where(k.isNotNull() & F.coalesce(k > high_water_mark(target, key), F.lit(True)))


def above_mark(delta: DataFrame, key: str, mark: int | None) -> DataFrame:
    """As ``above_high_water_mark``, for a mark that is known; the filter can reach the scan of the delta."""
    return delta.where(F.col(key).isNotNull() if mark is None else F.col(key) > F.lit(mark))


def append_above_mark(target: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """The stored rows unchanged plus the delta rows above the mark."""
    return target.unionByName(above_high_water_mark(delta, target, key))


@dataclass(frozen=True)
class Merge:
    """Result of a key-based merge: the merged table and the rejected delta rows."""

    merged: DataFrame
    accepted: DataFrame
    rejected: DataFrame


def split_delta(delta: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows of a de-duplicated delta."""
    rows = delta.distinct()
    per_key = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    single = per_key.where(F.col("_n") == 1).select(key)
    multiple = per_key.where(F.col("_n") > 1).select(key)
    accepted = rows.join(single, key, "left_semi")
    rejected = rows.where(F.col(key).isNull()).unionByName(rows.join(multiple, key, "left_semi"))
    return accepted, rejected


def upsert_by_key(target: DataFrame, delta: DataFrame, key: str) -> Merge:
    """Replace stored rows of accepted delta keys; insert the rest; keep other stored rows."""
    accepted, rejected = split_delta(delta, key)
    kept = target.join(accepted.select(key), key, "left_anti")
    merged = kept.unionByName(accepted.select(*target.columns))
    return Merge(merged=merged, accepted=accepted, rejected=rejected)


def rejected_key_count(rejected: DataFrame, key: str) -> Column:
    """Number of distinct non-NULL rejected keys, as a scalar-subquery column."""
    return rejected.agg(F.count_distinct(F.col(key)).alias("n")).scalar()
