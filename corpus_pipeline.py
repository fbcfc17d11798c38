"""Turn a raw corpus into token ids, one operator after the other.

``STAGES`` lists (name, function); each function takes (spark, docs, folder) and returns what it keeps of ``docs``.
``run`` applies them to the table ``documents`` of a folder and stores each result before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.llm import jobs, near_duplicates, passage_quality, personal_data, sentencepiece_codec, source_mixing
from salestar.llm.frames import fresh, stored
from salestar.sources.tables import read_table

LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    score = fresh(docs, "score")
    model = jobs.quality_model(docs, read_table(spark, folder, "labels"))
    return passage_quality.score(docs, model, into=score).filter(F.col(score) >= LEAST_QUALITY).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_first(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    masked = personal_data.mask(docs, personal_data.train(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources towards equal shares and shuffle the corpus."""
    return source_mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of every text."""
    model = sentencepiece_codec.load(os.path.join(os.environ["TOKENIZER_DIR"], jobs.MODEL_NAME))
    return sentencepiece_codec.encode(docs, model).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
