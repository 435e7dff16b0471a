"""Literal tables, integer sequences and a JSON rendering of rows for inspection."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal_table(spark: SparkSession, rows: Iterable, schema: T.StructType | str) -> DataFrame:
    """A table from a finite list of tuples, dicts or scalars with an explicit schema."""
    return spark.createDataFrame(list(rows), schema)


def integer_sequence(spark: SparkSession, n: int, start: int = 0, partitions: int | None = None) -> DataFrame:
    """``start, start+1, ..., start+n-1`` as column ``value`` (LONG); no rows when ``n <= 0``."""
    end = start + max(n, 0)
    return spark.range(start, end, 1, partitions).withColumnRenamed("id", "value")


def rows_as_json(df: DataFrame) -> DataFrame:
    """Render each row as one JSON object on one line, in column ``value``.

    Null fields are omitted, numbers stay numbers and strings are escaped as JSON requires.
    The rendering is a native expression, so it can feed a text sink at any scale; look at
    a bounded sample with ``rows_as_json(df).show(n, truncate=False)``.
    """
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))


def show_rows(df: DataFrame, n: int = 20) -> None:
    """Print at most ``n`` rows as JSON lines; only those rows reach the driver."""
    rows_as_json(df).show(n, truncate=False)
