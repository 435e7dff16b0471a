"""Sharding by rendezvous hashing: every record key picks its best-scoring shard.

A key scores ``-ln(u) / weight`` with each shard, where ``u`` is a uniform hash of key and shard,
and goes to the lowest score. Shards get keys in proportion to their weights, and adding a shard
only moves the keys that the new shard wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import as_record, from_record, unit

RUNS_PER_SHARD = 4096


def rendezvous_shard(key_hash: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) that wins a 64-bit key hash; a zero weight wins none."""
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be positive")
    scores = F.transform(
        F.array(*[F.lit(float(w)) for w in weights]),
        lambda w, i: F.struct(F.when(w > 0, -F.ln(unit(F.xxhash64(key_hash, i))) / w)
                              .otherwise(F.lit(float("inf"))).alias("score"), i.alias("shard")))
    return F.array_min(scores)["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], key: str = "doc_id", text: str = "text",
                  grown_weights: Sequence[float] | None = None) -> DataFrame:
    """Add ``shard`` and ``slot``, a gapless number from 0 within the shard.

    Key and weights alone decide the shard. Rows without a key spread by a hash of their text.
    Repeated rows share a shard and get slots of their own. With ``grown_weights``, the column
    ``grown_shard`` says where the row would go under them. Slots follow hash order; a shard is
    numbered in ``RUNS_PER_SHARD`` runs, so no task ranks a whole shard. An empty table stays empty.
    """
    key_hash = F.when(F.col(key).isNull(), F.xxhash64(F.lit("no key"), F.col(text))).otherwise(F.xxhash64(key))
    row_hash = F.xxhash64(F.lit("row"), F.col(key), F.col(text))
    rows = as_record(docs, key_hash=key_hash, row_hash=row_hash).select(
        "*", rendezvous_shard(F.col("key_hash"), weights).alias("shard"),
        F.pmod("row_hash", F.lit(RUNS_PER_SHARD)).alias("run"))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "run").agg(F.count("*").alias("rows"))
              .select("shard", "run", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    numbered = rows.withColumn(
        "place", F.row_number().over(Window.partitionBy("shard", "run").orderBy("row_hash")) - 1)
    placed = numbered.join(starts, ["shard", "run"])
    added = {"shard": F.col("shard").cast("int"), "slot": F.col("start") + F.col("place")}
    if grown_weights is not None:
        added["grown_shard"] = rendezvous_shard(F.col("key_hash"), grown_weights).cast("int")
    return from_record(placed, **added)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder ``shard=N`` per shard, each in several files that hold runs of slots."""
    (sharded.withColumn("slot_run", F.floor(F.col("slot") / 1_000_000))
     .repartition("shard", "slot_run").drop("slot_run").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
