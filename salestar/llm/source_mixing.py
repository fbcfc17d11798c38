"""Mix the sources of a corpus to target weights by Poisson replication.

Every source gets a mean repetition rate: its target share of the output, divided by what it holds. Each document is
then repeated a Poisson-distributed number of times with that mean, found by inverting the distribution at a point
that is hashed from the document, so a rerun gives the same corpus. Whole epochs and down-sampling are the same
operation, no source needs a sort or a counter, and every document is decided on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestar.llm.frames import fresh, small_side, unit_interval


def repetition_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, temperature: float = 0.5,
                     growth: float = 1.0, source: str = "source", text: str = "text") -> DataFrame:
    """One row per source: ``source``, ``chars`` it holds, and ``rate``, its mean number of repetitions.

    ``weights`` gives each source its share of the output (any positive scale; sources left out get none). Without it
    the shares follow ``chars ** temperature``: 1 keeps the natural mix and 0 makes all sources equal. The output
    holds ``growth`` times the characters of the input on average. A NULL source is a source of its own, NULL texts
    hold no characters, and a source without characters has the rate 1.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.coalesce(F.sum(F.length(text)), F.lit(0)).alias("chars"))
    if weights is None:
        share = F.when(F.col("chars") > 0, F.pow(F.col("chars").cast("double"), F.lit(temperature))).otherwise(0.0)
    else:
        share = F.lit(0.0)
        for name, weight in weights.items():
            share = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(weight))).otherwise(share)
        share = F.when(F.col("chars") > 0, share).otherwise(0.0)
    sizes = sizes.withColumn("share", share)
    totals = sizes.agg(F.sum("chars").alias("all_chars"), F.sum("share").alias("all_shares"))
    rate = F.col("share") / F.col("all_shares") * F.col("all_chars") * F.lit(growth) / F.col("chars")
    return sizes.crossJoin(F.broadcast(totals)).select(
        "source", "chars", F.when(F.col("chars") > 0, F.coalesce(rate, F.lit(0.0))).otherwise(1.0).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """The cumulative Poisson probabilities of 0, 1, 2, ... up to where the rest is below double precision."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(log_p.alias("log_p"),
                        F.concat(state["steps"], F.array(F.element_at(state["steps"], -1) + F.exp(log_p))).alias("steps"))

    steps = F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["steps"])
    return F.when(rate > 0, steps).otherwise(F.array(F.lit(1.0)))


def mix(docs: DataFrame, weights: dict[str | None, float] | None = None, temperature: float = 0.5, growth: float = 1.0,
        seed: int = 0, doc_id: str = "doc_id", source: str = "source", text: str = "text",
        copy_number: str | None = None) -> DataFrame:
    """Repeat each document by its source's rate and shuffle the result over all partitions.

    Returns the columns of ``docs``, and ``copy_number`` (from 1) if a name is given, under another name if
    ``docs`` has that one. See ``repetition_rates`` for the rates. Rows that repeat both id and text are repeated equally often. An empty table gives an empty one.
    """
    rates = small_side(repetition_rates(docs, weights, temperature, growth, source, text)
                       .select(F.col("source").alias(fresh(docs, "mixed_source")),
                               poisson_steps(F.col("rate")).alias(fresh(docs, "steps"))))
    name, steps = rates.columns
    copy = fresh(docs, copy_number or "copy")
    point = F.array(unit_interval(doc_id, text, F.lit(seed)))  # in an array, so that it is computed once a document
    copies = F.transform(point, lambda at: F.transform(F.filter(F.col(steps), lambda step: step < at),
                                                       lambda _, number: number + 1))[0]
    place = fresh(docs, "place")
    repeated = (docs.join(rates, docs[source].eqNullSafe(rates[name])).withColumn(copy, F.explode(copies))
                .withColumn(place, F.xxhash64(doc_id, text, copy, F.lit(seed + 1)))
                .repartition(place).sortWithinPartitions(place))
    return repeated.select(*[repeated[c] for c in docs.columns], *([copy] if copy_number else []))
