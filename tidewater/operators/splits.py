"""Repeatable N-way splits and union-all.

A split is a bucket column computed from a seeded hash of a row key, so every output can
be evaluated (or re-evaluated after a lost executor) on its own and still agree with the
others: each row lands in exactly one part whatever the partitioning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_bucket(key: Column | str, n: int, seed: int = 42) -> Column:
    """Bucket ``0..n-1`` from the first 32 bits of ``md5('<seed>:<key>')``, as INT.

    Uniform for any key type, equal keys get equal buckets, and the same value can be
    computed outside Spark (any MD5 implementation) to audit the split.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(k.cast("string"), F.lit(""))))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(n)).cast("int")


def random_bucket(n: int, seed: int = 42) -> Column:
    """Bucket from ``rand(seed)``; only repeatable for a fixed input partitioning.

    Checkpoint the frame before splitting on it, or prefer ``hash_bucket``.
    """
    return F.floor(F.rand(seed) * n).cast("int")


def assign_buckets(df: DataFrame, n: int, key: str | None = None, seed: int = 42,
                   bucket_name: str = "bucket") -> DataFrame:
    """Add a bucket column in ``0..n-1`` (hash of ``key``; of the whole row when ``key`` is None)."""
    if n <= 0:
        raise ValueError("n must be positive")
    key_col = F.col(key) if key else F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    return df.withColumn(bucket_name, hash_bucket(key_col, n, seed))


def split(df: DataFrame, n: int, key: str | None = None, seed: int = 42,
          bucket_name: str = "bucket") -> list[DataFrame]:
    """N disjoint frames whose union is ``df``; each can be read or written alone."""
    with_bucket = assign_buckets(df, n, key, seed, bucket_name)
    return [with_bucket.filter(F.col(bucket_name) == i).drop(bucket_name) for i in range(n)]


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union of frames with the same columns, matched by name, duplicates kept."""
    if not frames:
        raise ValueError("union_all needs at least one frame")
    return reduce(lambda a, b: a.unionByName(b), frames)
