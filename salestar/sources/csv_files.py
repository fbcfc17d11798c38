"""Sales CSV files: batch read, export, and streaming ingest into a Parquet table.

The files have a header with the 16 staged-sales columns, comma separators,
double-quoted cells with doubled quotes inside (JSON cells are quoted), empty
unquoted cells for NULL and ``yyyy-MM-dd HH:mm:ss`` timestamps (a fraction of a
second is accepted).  Lines Spark's CSV parser cannot type are kept, not
dropped: the raw text goes to ``_corrupt_record`` and a streaming ingest writes
them to a rejected-lines table.

The streaming ingest is exactly-once: the file source records processed files
in its checkpoint, and each micro-batch overwrites its own ``batch_id`` folder,
so a replayed micro-batch rewrites the same files instead of adding copies.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.sources.tables import RAW_COLUMNS, RAW_NESTED_COLUMNS, RAW_SALE_COLUMNS

CORRUPT = "_corrupt_record"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
RAW_CSV_SCHEMA = ", ".join(
    [f"{c} {'timestamp_ntz' if c == 'sale_date' else 'bigint'}" for c in RAW_SALE_COLUMNS]
    + [f"{c} string" for c in RAW_NESTED_COLUMNS])
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",  # what the parser puts for an empty unquoted cell; a quoted one stays text
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "multiLine": "false",
}


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Staged sales from CSV files, typed by an explicit schema (no inference pass).

    Returns the 16 columns plus ``_corrupt_record`` (NULL for well-formed lines).
    """
    return spark.read.options(**CSV_OPTIONS).schema(f"{RAW_CSV_SCHEMA}, {CORRUPT} string").csv(path)


def write_sales_csv(df: DataFrame, path: str) -> None:
    """Export staged sales in the same dialect (for hand-offs and round trips)."""
    (df.select(*RAW_COLUMNS).write.mode("overwrite")
     .options(header="true", quote='"', escape='"', nullValue="", timestampNTZFormat=TIMESTAMP_FORMAT,
              ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
     .csv(path))


def stage_sales_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str) -> None:
    """Ingest every CSV file that has arrived in ``landing_dir`` once, then stop.

    Good lines go to ``<table_dir>/staged_sales``, unparseable ones with their file
    to ``<table_dir>/rejected_lines``; both carry the source file path.
    """
    source = (spark.readStream.options(**CSV_OPTIONS).schema(f"{RAW_CSV_SCHEMA}, {CORRUPT} string")
              .csv(landing_dir)
              .withColumn("file_name", F.col("_metadata.file_path")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"batch_id={batch_id}"
        batch = batch.persist()
        try:
            batch.where(F.col(CORRUPT).isNull()).select("file_name", *RAW_COLUMNS).write.mode("overwrite").parquet(
                posixpath.join(table_dir, "staged_sales", folder))
            batch.where(F.col(CORRUPT).isNotNull()).select("file_name", F.col(CORRUPT).alias("line")).write.mode(
                "overwrite").parquet(posixpath.join(table_dir, "rejected_lines", folder))
        finally:
            batch.unpersist()

    query = (source.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_stream_staged(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows ingested by ``stage_sales_stream`` so far."""
    return spark.read.parquet(posixpath.join(table_dir, "staged_sales")).drop("batch_id")
