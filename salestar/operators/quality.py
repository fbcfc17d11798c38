"""Data-quality checks.  A check returns its offending rows and passes when there are none.

Counting failures for a whole star takes one aggregation per table: keys are
counted per value (partial counts before the shuffle), and NULL keys are counted
in the same pass, so no check re-reads a table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL key values found in more than one row, with their row count."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is NULL."""
    return df.where(F.col(key).isNull())


def check_quantity(fact: DataFrame, column: str = "quantity") -> DataFrame:
    """Rows with a negative quantity; 0 and NULL pass."""
    return fact.where(F.col(column) < 0)


def key_failures(df: DataFrame, key: str) -> DataFrame:
    """One row: ``unique`` and ``not_null`` failure counts for ``key``."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    k = F.col(key)
    return per_key.agg(
        F.count_if(k.isNotNull() & (F.col("_n") > 1)).alias("unique"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("not_null"),
    )


def null_key_count(df: DataFrame, key: str) -> Column:
    return F.count_if(F.col(key).isNull())


def duplicate_keys(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """Every non-NULL key value in more than one row of any table."""
    parts = [check_unique(df, keys[name]).select(
        F.lit(name).alias("table_name"), F.col(keys[name]).cast("bigint").alias("key_value"),
        F.col("occurrences").cast("bigint")) for name, df in tables.items()]
    return _union(parts)


def null_key_rows(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """Per table, the number of rows with a NULL key (0 included)."""
    parts = [df.agg(null_key_count(df, keys[name]).cast("bigint").alias("null_key_rows"))
             .select(F.lit(name).alias("table_name"), "null_key_rows") for name, df in tables.items()]
    return _union(parts)


def quality_report(tables: Mapping[str, DataFrame], keys: Mapping[str, str],
                   fact_table: str, quantity: str = "quantity") -> DataFrame:
    """Failure count of every check: unique and not_null per table, then the quantity check."""
    parts = []
    for name, df in tables.items():
        f = key_failures(df, keys[name])
        parts.append(f.select(F.lit("unique").alias("check_name"), F.lit(name).alias("table_name"),
                              F.col("unique").cast("bigint").alias("failures")))
        parts.append(f.select(F.lit("not_null").alias("check_name"), F.lit(name).alias("table_name"),
                              F.col("not_null").cast("bigint").alias("failures")))
    fact = tables[fact_table]
    parts.append(fact.agg(F.count_if(F.col(quantity) < 0).cast("bigint").alias("failures")).select(
        F.lit("non_negative_quantity").alias("check_name"), F.lit(fact_table).alias("table_name"), "failures"))
    report = _union(parts)
    return report.withColumn("passed", F.col("failures") == 0)


def relationship(fact: DataFrame, dim: DataFrame, name: str, key: str) -> DataFrame:
    """One row for dimension ``name``: how many fact rows find no, one or several of its rows by ``key``.

    NULL keys are counted apart and allowed.  Both sides are counted per key first, so a frequent key is one row of the join.
    """
    sold = fact.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    known = dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
    unknown = F.col(key).isNotNull() & F.col("versions").isNull()
    classes = {"null_rows": F.col(key).isNull(), "unmatched_rows": unknown, "single_rows": F.col("versions") == 1,
               "ambiguous_rows": F.col("versions") > 1}
    counts = [F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint").alias(c) for c, cond in classes.items()]
    out = sold.join(known, key, "left").agg(*counts, F.count_if(unknown).cast("bigint").alias("unmatched_keys"))
    return out.select(F.lit(name).alias("dimension"), "*", ((F.col("unmatched_rows") == 0) & (F.col("ambiguous_rows") == 0)).alias("passed"))


def relationships(fact: DataFrame, dims: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """``relationship`` for each dimension."""
    return _union([relationship(fact, dim, name, keys[name]) for name, dim in dims.items()])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
