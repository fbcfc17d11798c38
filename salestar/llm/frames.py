"""Small helpers for DataFrames that hold columns of any name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestar.sources.tables import new_run_folder, shared_folder

BROADCAST_ROWS = 200_000


def fresh(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (ignoring case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, so later steps survive lost executors."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A settled join side, broadcast only if its counted rows are at most ``rows``; else Spark chooses the join."""
    df = settled(df)
    return F.broadcast(df) if df.count() <= rows else df


def unit_interval(*columns: Column | str) -> Column:
    """A number strictly between 0 and 1 that depends only on the values of the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double") * F.lit(2.0 ** -53) + F.lit(2.0 ** -54)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once a row however often it is used."""
    return F.transform(F.array(value), use)[0]


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in a new folder beside the checkpoints and read it back."""
    path = new_run_folder(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def marked(rows: DataFrame, wanted: DataFrame, keys: list[str], mark: str, bits: int = 1 << 23) -> DataFrame:
    """Add a boolean column ``mark`` that is true for every row that has a partner in ``wanted``, without a shuffle.

    Every key of ``wanted`` sets one bit of a bitmap of fixed size, which is broadcast. Some rows without a partner are
    marked too, the more the more keys there are, so a join must follow. It spares the other rows the way.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(bits))
    bucket, bitmap = fresh(rows, "bucket"), fresh(rows, "bitmap")
    bitmaps = (wanted.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias(bucket))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias(bitmap)))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(bitmap, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return (rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(place) == F.col(bucket), "left")
            .select(*[rows[c] for c in rows.columns], found.alias(mark)))


def marked_rows(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The rows that ``marked`` marks."""
    mark = fresh(rows, "mark")
    return marked(rows, wanted, keys, mark).filter(mark).drop(mark)
