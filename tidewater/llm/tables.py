"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"
#: Folders that `settled` has written in the current block of `working_tables`.
_WRITTEN: ContextVar[list[str]] = ContextVar("written")


def as_record(df: DataFrame, **columns: Column) -> DataFrame:
    """The whole row as one struct column ``record`` beside ``columns``.

    Operators work on the columns they name here, so input columns of any name pass through
    untouched and can't clash with the operator's own.
    """
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("record"),
                     *[value.alias(name) for name, value in columns.items()])


def from_record(df: DataFrame, **columns: Column) -> DataFrame:
    """Unpack ``record`` and add ``columns``; an added column replaces an input one of its name."""
    added = {name.lower() for name in columns}
    fields = [c for c in df.schema["record"].dataType.names if c.lower() not in added]
    return df.select(*[F.col("record").getField(c).alias(c) for c in fields],
                     *[value.alias(name) for name, value in columns.items()])


def settled(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps then read the stored rows instead of repeating the work, also after the loss of
    an executor. The table stays until a block of ``working_tables`` deletes it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    _WRITTEN.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Give a function that deletes all tables ``settled`` wrote in the block so far, but for the last.

    Call it once the last one holds all that is still needed of the others. What is left at the end of
    the block belongs to the block around it.
    """
    written: list[str] = []
    around = _WRITTEN.get([])

    def delete_earlier() -> None:
        while len(written) > 1:
            path = spark._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    token = _WRITTEN.set(written)
    try:
        yield delete_earlier
    finally:
        _WRITTEN.reset(token)
        around.extend(written)


def unit(h: Column) -> Column:
    """A 64-bit hash as a number strictly between 0 and 1."""
    return (F.shiftrightunsigned(h, 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def is_in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """True where crc32 of the id as text leaves ``fold`` when divided by ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


FILTER_LONGS = 1 << 18


class HashFilter:
    """A bit set of fixed size (2 MB) over 64-bit hashes, to drop rows before a join shuffles them.

    It lets every hash of ``hashes`` pass and most others not. The more it holds, the more it lets
    pass; it never stops one that it holds.
    """

    def __init__(self, hashes: DataFrame):
        h = F.col(hashes.columns[0])
        filled = hashes.select(self._slot(h).alias("slot"), self._bit(h).alias("bit")).groupBy("slot").agg(
            F.bit_or("bit").alias("bits"))
        every = hashes.sparkSession.range(0, FILTER_LONGS, numPartitions=1).select(F.col("id").cast("int").alias("slot"))
        dense = every.join(filled, "slot", "left").select("slot", F.coalesce("bits", F.lit(0)).alias("bits"))
        self._bits = dense.agg(F.sort_array(F.collect_list(F.struct("slot", "bits"))).alias("all")).select(
            "all.bits").scalar()

    @staticmethod
    def _slot(h: Column) -> Column:
        return F.shiftrightunsigned(h, 6).bitwiseAND(F.lit(FILTER_LONGS - 1)).cast("int")

    @staticmethod
    def _bit(h: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(F.lit(63)).cast("int"))

    def may_hold(self, h: Column) -> Column:
        return F.coalesce(F.get(self._bits, self._slot(h)).bitwiseAND(self._bit(h)) != 0, F.lit(False))
