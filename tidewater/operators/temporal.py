"""Joins and groups by time: the last earlier record, overlapping intervals, unbroken runs.

Rows of one key are dealt into pieces of time, so a key with very many rows is shared by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, right: DataFrame, keys: list[str], time: str, columns: list[str], into: str,
               piece: int) -> DataFrame:
    """Add to each left row, as the struct ``into``, the last right row of its keys with a smaller ``time``.

    ``time`` is a whole number on both sides. Of right rows with equal times, the one with the largest
    ``columns``, in their order, counts; the struct holds ``time`` and ``columns``. It is null where there is
    no earlier row. Null keys match each other. Every left row comes out once.

    Each key's rows are split into pieces of ``piece`` units of time. Within a piece a running maximum finds
    the last record; from the pieces before, only their own last records are needed.
    """
    names, slot = left.columns, F.floor(F.col(time) / piece).alias("__piece")
    record = F.struct(time, *columns)
    none = F.lit(None)
    rows = left.select(*keys, time, slot, F.struct(*names).alias("__row"), none.cast(right.select(record).schema[0].dataType).alias("__record")
                       ).unionByName(right.select(*keys, time, slot, none.cast(left.select(F.struct(*names)).schema[0].dataType).alias("__row"),
                                                  record.alias("__record")))
    pieces = rows.groupBy(*keys, "__piece").agg(F.max("__record").alias("__last"))
    before = Window.partitionBy(*keys).orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(*[F.col(k).alias(f"__{k}") for k in keys], F.col("__piece").alias("__of"),
                           F.max("__last").over(before).alias("__earlier"))
    within = Window.partitionBy(*keys, "__piece").orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("__found", F.max("__record").over(within)).filter("__row is not null")
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    return found.join(pieces, [*same, F.col("__piece") == F.col("__of")]).select(
        "__row.*", F.coalesce("__found", "__earlier").alias(into))


def overlapping_pairs(intervals: DataFrame, key: str, id: str, start: str, end: str, piece: float) -> DataFrame:
    """All pairs of intervals of one key that share more than a point in time.

    Returns ``key``, ``first`` and ``second`` (ids; the first starts earlier, or has the smaller id),
    ``shared_from`` and ``shared_until``. Intervals end after they start. A null key overlaps nothing.

    An interval is listed under every piece of ``piece`` units of time that it touches, and meets the
    intervals that start there; so each pair meets once, and only near ones are compared.
    """
    def slot(at: str) -> Column:
        return F.floor(F.col(at) / piece)

    one = intervals.select(key, F.col(id).alias("first"), F.col(start).alias("first_start"), F.col(end).alias("first_end"),
                           F.explode(F.sequence(slot(start), slot(end))).alias("piece"))
    other = intervals.select(key, F.col(id).alias("second"), F.col(start).alias("second_start"),
                             F.col(end).alias("second_end"), slot(start).alias("piece"))
    later = (F.col("second_start") > F.col("first_start")) | (
        (F.col("second_start") == F.col("first_start")) & (F.col("second") > F.col("first")))
    return one.join(other, [key, "piece"]).filter(later & (F.col("second_start") < F.col("first_end"))).select(
        key, "first", "second", F.col("second_start").alias("shared_from"),
        F.least("first_end", "second_end").alias("shared_until"))


def runs(rows: DataFrame, keys: list[str], at: str, longest_step: int, **totals: Column) -> DataFrame:
    """Unbroken runs of the dates ``at`` per key, with ``first_date``, ``last_date`` and ``totals`` over each.

    A run ends where the next date is more than ``longest_step`` days later.
    """
    order = Window.partitionBy(*keys).orderBy(at)
    starts = F.coalesce(F.date_diff(at, F.lag(at).over(order)) > longest_step, F.lit(True)).cast("int")
    numbered = rows.withColumn("__starts", starts).withColumn("__run", F.sum("__starts").over(order))
    return numbered.groupBy(*keys, "__run").agg(
        F.min(at).alias("first_date"), F.max(at).alias("last_date"), *[c.alias(n) for n, c in totals.items()]).drop("__run")
