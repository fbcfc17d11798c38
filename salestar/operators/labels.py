"""Relating fact rows to dimension labels, and filtering by label members.

A dashboard relationship is not an inner join: a fact row takes a label through a
left join to the *distinct* (key, label) pairs of the dimension.  It counts once
under each distinct label of its key, and under a NULL label when nothing matches.
Repeated dimension rows therefore never multiply a measure.

For scale the fact is always aggregated by the join key first (map-side partial
aggregation, then one shuffle on the key), so the label join sees one row per key
instead of one per sale, and a hot key (a house product in a tenth of all sales)
is collapsed before it can skew a join partition.  The (key, label) pairs are a
projection of a dimension; adaptive execution broadcasts them when their measured
size is under the broadcast threshold and falls back to a shuffled join otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestar.functions.measures import as_exact


def label_pairs(dim: DataFrame, key: str, labels: Sequence[str]) -> DataFrame:
    """The distinct (key, labels...) rows of a dimension."""
    return dim.select(key, *labels).distinct()


def aggregate_by(fact: DataFrame, keys: Sequence[Column | str], sums: Mapping[str, Column],
                 exact: Iterable[str] = ()) -> DataFrame:
    """Group ``fact`` by ``keys`` and sum each expression; names in ``exact`` sum as decimals."""
    exact = set(exact)
    aggs = [F.sum(as_exact(expr) if name in exact else expr).alias(name) for name, expr in sums.items()]
    return fact.groupBy(*keys).agg(*aggs)


def resum_by(df: DataFrame, keys: Sequence[Column | str], names: Iterable[str]) -> DataFrame:
    """Group partial sums again by coarser keys."""
    return df.groupBy(*keys).agg(*[F.sum(F.col(n)).alias(n) for n in names])


def attach_labels(per_key: DataFrame, dim: DataFrame, key: str, labels: Sequence[str]) -> DataFrame:
    """Left join pre-aggregated rows to the dimension's distinct (key, label) pairs."""
    return per_key.join(label_pairs(dim, key, labels), key, "left")


def totals_by_label(fact: DataFrame, dim: DataFrame, key: str, labels: Sequence[str],
                    sums: Mapping[str, Column], exact: Iterable[str] = ()) -> DataFrame:
    """Sums per label: pre-aggregate by key, attach labels, re-aggregate by label."""
    per_key = aggregate_by(fact, [key], sums, exact)
    labelled = attach_labels(per_key, dim, key, labels)
    return resum_by(labelled, labels, sums.keys())


def is_member(label: Column, members: Sequence[str | None]) -> Column:
    """True if a label is one of ``members``; NULL matches NULL."""
    cond = F.lit(False)
    for m in members:
        cond = cond | (label.isNull() if m is None else F.coalesce(label == F.lit(m), F.lit(False)))
    return cond


def keys_with_label(dim: DataFrame, key: str, label: str, members: Sequence[str | None]) -> DataFrame:
    """Distinct non-NULL keys having at least one label among ``members`` (NULL matches NULL)."""
    return dim.where(F.col(key).isNotNull() & is_member(F.col(label), members)).select(key).distinct()


def flag_by_label(fact: DataFrame, dim: DataFrame, key: str, tests: Mapping[str, tuple[str, Sequence[str | None]]]) -> DataFrame:
    """Add a boolean column for each test (label, members): whether ``filter_by_label`` would keep the row.

    All tests on one key take one join.  It needs the selected keys only, unless a NULL
    member also selects the keys that the dimension does not know.
    """
    flags = dim.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(
        *[F.bool_or(is_member(F.col(label), members)).alias(name) for name, (label, members) in tests.items()])
    if not any(None in members for _, members in tests.values()):
        flags = flags.where(F.greatest(*[F.col(name) for name in tests], F.lit(False)))
    joined = fact.join(flags, F.col(key) == F.col("_key"), "left").drop("_key")
    return joined.withColumns({name: F.coalesce(name, F.lit(None in members)) for name, (_, members) in tests.items()})


def filter_by_label(fact: DataFrame, dim: DataFrame, key: str, label: str,
                    members: Sequence[str | None]) -> DataFrame:
    """Fact rows with some label of their key among ``members``; each passes once.

    A NULL member also selects rows whose key matches no dimension row (their label
    is NULL too).  Implemented as semi joins, so a row is never duplicated.
    """
    wanted = keys_with_label(dim, key, label, members)
    matched = fact.join(wanted, key, "left_semi")
    if None not in members:
        return matched
    known = dim.where(F.col(key).isNotNull()).select(key).distinct()
    unmatched = fact.join(known, key, "left_anti")
    # A row is either matched to the dimension or not, so the union is disjoint
    # except for keys that match and carry a NULL label; those are in ``matched``.
    return matched.unionByName(unmatched)


def order_by_measure(df: DataFrame, measure: str, label: str | Sequence[str]) -> DataFrame:
    """Descending by measure, NULLs last, then ascending by label (NULLs last)."""
    labels = [label] if isinstance(label, str) else list(label)
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(lb).asc_nulls_last() for lb in labels])


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Put the columns of a one-row table beside every row of ``df``.

    ``one_row`` must be an aggregate without grouping keys, which returns exactly
    one row whatever the input size, so broadcasting it is safe and ``df`` is
    never shuffled.  Table-wide figures (a grand total, the latest year) are
    computed once this way instead of once per reference.
    """
    return df.crossJoin(F.broadcast(one_row))
