"""Remove passages of several sentences that an earlier document already has.

A window of a fixed number of sentences slides over every text. Text pasted into the middle of a sentence may have fewer
whole ones, so shorter windows count as well where they are long enough to say something of their own. All windows are
fingerprinted, their fingerprints joined over the whole corpus, and every sentence is removed that lies in a window which
is not the first of its kind. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestar.llm.frames import fresh, marked, once, stored

SENTENCES = 3
LONG = 120  # characters, about twenty words
KEY = ["doc", "doc_check"]
SPAN = ["span", "span_check"]
# Where a sentence starts: after a line break, after white space that follows . ! ? and closing marks, or right after 。！？
SENTENCE_START = r"""(?<=\s)(?=\S)(?:(?<=[.!?…]["'”’»)\]]{0,2}\s{1,4})|(?<=\n\s{0,4}))|(?<=[。！？])(?=\S)"""


def sentences(text: Column) -> Column:
    """The sentences of a text, each with the white space after it; joined they give the text again."""
    return F.split(text, SENTENCE_START)


def windows(text: Column, count: int, long: int) -> Column:
    """``start``, ``end``, ``span`` and ``span_check`` of every run of ``count`` sentences, and of fewer that have ``long`` characters.

    White space within them is all one.
    """

    def fingerprints(plain: Column) -> Column:
        def window(start: Column, size: int) -> Column:
            run = [F.get(plain, start + n) for n in range(size)]
            counts = run[-1].isNotNull()
            if size < count:
                counts &= sum(map(F.length, run[1:]), F.length(run[0])) >= long
            return F.when(counts, F.struct(start.alias("start"), (start + (size - 1)).alias("end"),
                                           F.xxhash64(*run).alias("span"), F.hash(*run).alias("span_check")))

        found = F.transform(plain, lambda _, start: F.array(*[window(start, size) for size in range(1, count + 1)]))
        return F.array_compact(F.flatten(found))

    return once(F.transform(sentences(text), lambda s: F.trim(F.regexp_replace(s, r"\s+", " "))), fingerprints)


def without(text: Column, places: Column) -> Column:
    """The text without the windows at ``places``, and how many sentences that takes."""

    def cut(parts: Column) -> Column:
        covered = F.flatten(F.transform(places, lambda place: F.sequence(place["start"], place["end"])))
        kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), covered)
        return F.struct(F.array_join(F.transform(kept, lambda at: F.get(parts, at)), "").alias("text"),
                        (F.size(parts) - F.size(kept)).alias("removed"))

    return once(sentences(text), cut)


def remove_repeated_spans(docs: DataFrame, count: int = SENTENCES, doc_id: str = "doc_id", text: str = "text",
                          removed: str = "sentences_removed", long: int = LONG) -> DataFrame:
    """Remove the sentences of every repeated run of ``count`` sentences, except where it comes first by document id and position.

    Runs of fewer sentences count too if they have ``long`` characters. Returns the rows and columns of ``docs`` with the
    shorter ``text`` and the number of sentences ``removed`` (under another name if ``docs`` has that one). Wording must
    agree exactly; white space may differ. Only whole sentences go: where a repeated passage begins or ends within one,
    that sentence stays. NULL and empty texts stay as they are. Rows that repeat both id and text count as one document.
    """
    key = [F.xxhash64(doc_id, text).alias("doc"), F.hash(doc_id, text).alias("doc_check")]

    def keyed(own: Column) -> Column:  # here, as Spark would compute a key beside the explosion anew for every window
        return F.transform(windows(F.col(text), count, long), lambda window: F.struct(
            *[own[name].alias(name) for name in KEY], *[window[name].alias(name) for name in ("start", "end", *SPAN)]))

    spans = stored(docs.filter(F.col(text).isNotNull())
                   .select(F.col(doc_id).alias("id"), F.explode(once(F.struct(*key), keyed)).alias("at")).select("id", "at.*"))
    often = stored(spans.groupBy(*SPAN).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(*SPAN))
    repeated = stored(spans.join(often, SPAN))
    place = F.struct("id", *KEY, "start")
    firsts = stored(repeated.groupBy(*SPAN).agg(F.min(place).alias("first")))
    later = repeated.join(firsts, SPAN).filter(place != F.col("first"))
    places = stored(later.groupBy(*KEY).agg(F.collect_set(F.struct("start", "end")).alias("places")))

    columns = {name: f"c{n}" for n, name in enumerate(docs.columns)}  # other names than those added here
    rows = marked(docs.select(*[docs[name].alias(new) for name, new in columns.items()], *key), places, KEY, "mark")
    order = lambda changed: [(changed if name == text else F.col(new)).alias(name) for name, new in columns.items()]
    own, count_name = F.col(columns[text]), fresh(docs, removed)
    cut = rows.filter("mark").join(places, KEY, "left").withColumn("cut", F.when(F.col("places").isNotNull(), without(own, F.col("places"))))
    return (rows.filter("NOT mark").select(*order(own), F.lit(0).alias(count_name))
            .unionAll(cut.select(*order(F.when(F.col("cut").isNull(), own).otherwise(F.col("cut.text"))),
                                 F.coalesce("cut.removed", F.lit(0)).alias(count_name))))
