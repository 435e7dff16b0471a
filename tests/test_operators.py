"""Small operators on hand-built rows."""

from __future__ import annotations
from tidewater.operators.splits import random_bucket
from tidewater.session import checkpoint_root


def test_random_bucket_is_repeatable_once_checkpointed(spark):
    checkpoint_root(spark)
    df = spark.range(200).repartition(4).withColumn("b", random_bucket(3, seed=5)).checkpoint()
    first = sorted(map(tuple, df.collect()))
    assert first == sorted(map(tuple, df.collect()))
    assert {b for _, b in first} <= {0, 1, 2}
