"""Mixing sources to target weights by capped water-filling.

Every source should give words in proportion to its weight. A source whose share exceeds
``max_epochs`` times its size is held there, and the excess is shared among the others by weight,
until no share is above its cap. Documents are then repeated whole, and a seeded sample of each
source's documents gives the fraction that remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import WORD, as_record, from_record, settled

RUNS_PER_SOURCE = 4096


def n_words(text: Column) -> Column:
    """Number of words in a text; none in a null one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    Targets sum to ``share`` times all sizes unless the caps forbid it; then every source with a
    weight stands at its cap. Each pass fixes the sources that their share would overfill. Only
    three sums and a count reach the driver.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    level, fixed = 0.0, -1
    while True:
        full = cap <= weight * F.lit(level)
        total, held, open_weight, now_fixed = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, cap)), F.sum(F.when(~full, weight)), F.count(F.when(full, 1))
        ).first()
        if not open_weight:
            level = float("inf")
        if not open_weight or now_fixed == fixed:
            break
        fixed = now_fixed
        level = (share * total - (held or 0.0)) / open_weight
    return sources.withColumn("target", F.when(weight > 0, F.least(cap, weight * F.lit(level))).otherwise(F.lit(0.0)))


def _cuts(measured: DataFrame, runs: DataFrame, filled: DataFrame) -> DataFrame:
    """Per source, the last hash order of the documents that are taken once more."""
    by_source = Window.partitionBy("source").rowsBetween(Window.unboundedPreceding, -1)
    joined = (runs.join(filled.select(F.col("source").alias("named"), "extra"),
                        F.col("source").eqNullSafe(F.col("named"))).drop("named")
              .withColumn("before", F.coalesce(F.sum("run_size").over(by_source.orderBy("run")), F.lit(0))))
    last = joined.filter((F.col("before") < F.col("extra")) & (F.col("extra") <= F.col("before") + F.col("run_size")))
    rows = measured.select("source", "run", "size", "order").join(
        last.select(F.col("source").alias("named"), F.col("run").alias("last_run"), "extra", "before"),
        F.col("source").eqNullSafe(F.col("named")) & (F.col("run") == F.col("last_run")))
    steps = rows.groupBy("source", "order").agg(
        F.sum("size").alias("size"), F.first("extra").alias("extra"), F.first("before").alias("before"),
        F.first("run").alias("run"))
    reached = F.col("before") + F.coalesce(F.sum("size").over(by_source.orderBy("order")), F.lit(0))
    taken = steps.withColumn("in", reached + F.col("size") / 2 <= F.col("extra"))
    run_begins = F.shiftleft(F.col("run") - RUNS_PER_SOURCE // 2, 52)
    return taken.groupBy("source").agg(
        F.coalesce(F.max(F.when(F.col("in"), F.col("order"))), F.min(run_begins) - 1).alias("cut"))


def _mixed(docs: DataFrame, weights: DataFrame, share: float, max_epochs: float, seed: int, source: str, text: str,
           key: str) -> DataFrame:
    """Whole rows as ``record`` beside ``size``, ``source_size``, ``target`` and ``copies``."""
    order = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    measured = settled(as_record(docs, source=F.col(source), size=n_words(F.col(text)), order=order).withColumn(
        "run", F.shiftright("order", 52) + RUNS_PER_SOURCE // 2), "mix-documents")
    runs = settled(measured.groupBy("source", "run").agg(F.sum("size").alias("run_size")), "mix-runs")
    sizes = runs.groupBy("source").agg(F.sum("run_size").alias("source_size"))
    weighed = settled(sizes.join(weights.select(F.col("source").alias("named"), "weight"),
                                 F.col("source").eqNullSafe(F.col("named")), "left").drop("named"), "mix-weights")
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    filled = water_fill(weighed, share, max_epochs).withColumn("whole", F.floor(epochs)).withColumn(
        "extra", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = filled.join(_cuts(measured, runs, filled).withColumnRenamed("source", "named"),
                       F.col("source").eqNullSafe(F.col("named")), "left")
    plan = settled(plan.select(F.col("source").alias("named"), "source_size", "target", "whole", "cut"), "mix-plan")
    mixed = measured.join(plan, F.col("source").eqNullSafe(F.col("named")))
    once_more = F.coalesce((F.col("order") <= F.col("cut")).cast("long"), F.lit(0))
    return mixed.select("record", "size", "source_size", "target", (F.col("whole") + once_more).alias("copies"))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2.0, seed: int = 17,
                source: str = "source", text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``copies`` to every document.

    ``weights`` has one row per source: ``source`` (null stands for documents without one) and
    ``weight``; a source that isn't listed weighs nothing. A source's epochs are its target over its
    size. Each document is taken the whole number of times in that, and the documents first in a
    seeded hash order once more, up to the one that brings the source nearest to its target.
    Repeated rows fall together in that order. Empty and null texts have size 0. An empty table
    stays empty.
    """
    mixed = _mixed(docs, weights, share, max_epochs, seed, source, text, key)
    return from_record(mixed, **{name: F.col(name) for name in ("size", "source_size", "target", "copies")})


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row as many times as its ``copies`` says."""
    return mixed.filter("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))


def mix_documents(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2.0, seed: int = 17,
                  source: str = "source", text: str = "text", key: str = "doc_id") -> DataFrame:
    """The mix that ``mix_sources`` plans, with the columns of ``docs`` only, whatever their names.

    Documents without words are repeated like the others of their source.
    """
    return from_record(repeat_documents(_mixed(docs, weights, share, max_epochs, seed, source, text, key)))
