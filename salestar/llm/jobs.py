"""Jobs that apply each operator to the tables ``documents``, ``labels`` and ``embeddings`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.llm import (curve_neighbours, exact_copies, merkle_manifest, near_duplicates, passage_quality, personal_data,
                          repeated_substrings, sentence_spans, sentencepiece_codec, source_mixing, target_resampling,
                          top_products, toxicity)
from salestar.sources.tables import read_table

MODEL_NAME = "piece_bpe_32k.model"


def _hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    model = sentencepiece_codec.load(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_NAME))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ids = sentencepiece_codec.encode(docs, model).drop("text")
    decoded = sentencepiece_codec.decode(ids, model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          _hex(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
                          _hex(F.col("decoded")).alias("decoded_sha256"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with its sources brought towards equal shares, as large as before, in shuffled order."""
    return source_mixing.mix(read_table(spark, folder, "documents"), copy_number="copy_number")


def documents_without_repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats within the corpus in strings of 200 bytes, and a digest of the rest."""
    return repeated_substrings.removal_summary(read_table(spark, folder, "documents"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of several sentences that an earlier document has."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return sentence_spans.remove_repeated_spans(docs)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, named by the smallest document id in it, and its size."""
    classes = near_duplicates.label_classes(read_table(spark, folder, "documents"))
    return classes.select("doc_id", "class_id", "class_size")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest other vectors of every hundredth embedding."""
    return curve_neighbours.search(read_table(spark, folder, "embeddings"), "id % 100 = 0")


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 largest integer inner products of every hundredth embedding with the other ones."""
    vectors = read_table(spark, folder, "embeddings")
    return top_products.search(vectors, vectors.filter("vec_id % 100 = 0"))


def _counted(spans: str, kind: str) -> Column:
    return F.size(F.filter(F.split(spans, ","), lambda span: span.startswith(kind + ":"))).cast("long")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find(docs, personal_data.train(docs))
    return found.select("doc_id", *[_counted("certain", kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
                        _hex(F.col("certain")).alias("base_sha256"), "spans")


def _held_out(folds: int, fold: int) -> Column:
    """Documents kept from training: those whose id falls in one fold of its CRC-32."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> passage_quality.Attention:
    """A quality model trained on the labelled documents that are not held out."""
    known = labels.filter(~_held_out(5, 0)).select("doc_id", F.col("quality").alias("label"))
    return passage_quality.train(docs.select("doc_id", "text").join(known, "doc_id"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether it is good enough to keep."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = passage_quality.score(docs, quality_model(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, and whether it counts as toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    known = read_table(spark, folder, "labels").filter(~_held_out(3, 1)).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.ToxicityModel(docs.join(known, "doc_id")).score(docs)
    return scored.select("doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the documents with equal texts stays, for every document."""
    return exact_copies.label_copies(read_table(spark, folder, "documents"))


def manifest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest of the documents, lose the line breaks of every other one, and verify them all against it.

    ``verified`` is false for the documents that this changed.
    """
    docs = read_table(spark, folder, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    leaf = merkle_manifest.digest_of(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text")))
    found = merkle_manifest.digest_of(*map(F.col, ("doc_id", "source", "lang", "n_chars")), F.replace("text", F.lit("\n"), F.lit("")))
    rows = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(altered, found).otherwise(leaf).alias("found"))
    proved = merkle_manifest.proofs(rows)
    return proved.select("doc_id", "leaf", "subroot", "root", merkle_manifest.siblings_digest(F.col("path")).alias("proof_sha256"),
                         merkle_manifest.folded(F.col("found"), F.col("path")).alias("folded_root")).withColumn(
                             "verified", F.col("folded_root") == F.col("root"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the tenth of the documents that resembles the benchmark texts, and score them all."""
    return target_resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
