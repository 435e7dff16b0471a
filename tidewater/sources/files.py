"""File sources and sinks: Parquet tables, CSV by header name, and text lines.

Readers return lazy DataFrames, so Spark pushes filters and column pruning into the scan.
Sinks write ordinary Spark output folders (one part file per task, or ``shards`` files).
They refuse to replace an existing output unless the caller passes another ``mode``.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Declared schemas of the tables the jobs read, so readers never infer them from file footers.
TABLE_SCHEMAS = {
    "flights": (
        "flight_id BIGINT, flight_date STRING, reporting_airline STRING, flight_number_reporting_airline BIGINT, "
        "origin_city_name STRING, origin STRING, dest_city_name STRING, dest STRING, actual_elapsed_time STRING, "
        "distance STRING, cancelled STRING, dep_delay STRING, tail_number STRING, source_file STRING, "
        "ingested_at TIMESTAMP_NTZ"),
    "airports": "iata STRING, name STRING, city STRING, country STRING, altitude BIGINT",
    "text_lines": "line_id BIGINT, file_name STRING, line_no BIGINT, value STRING",
    "accounts": "account_id BIGINT, name STRING, age BIGINT, gender STRING, email STRING, is_active BOOLEAN",
    "employees": "id BIGINT, name STRING, joining_date STRING, dept_id STRING, is_active BOOLEAN",
    "departments": "id STRING, dept_name STRING",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    Known tables are read with their declared schema (columns bound by name); others
    take the schema stored in the files.
    """
    return read_parquet(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", TABLE_SCHEMAS.get(name))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read Parquet files; with ``schema``, exactly the declared columns, bound by name.

    A declared schema also spares Spark reading file footers to infer one, which on a
    folder of many files is a job of its own.
    """
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)


def read_text_lines(spark: SparkSession, pattern: str, with_file_name: bool = False) -> DataFrame:
    """One row per line (column ``value``) of every file matching ``pattern``.

    Lines are split on LF only, so a carriage return before the line break stays part of
    the line, as does every blank line. With ``with_file_name`` a ``file_name`` column holds
    the path of the file each line came from.
    """
    df = spark.read.option("lineSep", "\n").text(pattern)
    if with_file_name:
        df = df.select(F.col("_metadata.file_path").alias("file_name"), "value")
    return df


# Marker no field holds; read as the CSV null value so that only unquoted empty fields are
# missing while a quoted empty field ("") stays an empty string.
_NO_NULL_TEXT = "\u0000"


def _files_by_header(spark: SparkSession, pattern: str) -> dict[str, list[str]]:
    """The files that match ``pattern``, by their first line. Only one line per file reaches the driver."""
    lines = spark.read.text(pattern).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), "value",
        F.monotonically_increasing_id().alias("place"))
    first = lines.filter("start = 0").groupBy("path").agg(F.min_by("value", "place").alias("header"))
    files: dict[str, list[str]] = {}
    for row in first.orderBy("header", "path").collect():
        files.setdefault(row.header, []).append(unquote(row.path))
    return files


def read_csv_by_header(spark: SparkSession, pattern: str, columns: list[str] | None = None, sep: str = ",",
                       malformed: str | None = None, names: dict[str, str] | None = None,
                       needed: list[str] | None = None) -> DataFrame:
    """Read CSV files with a header row, every field as text, and select ``columns`` by name.

    Files with equal headers are read together and the groups are joined by column name, so files
    may order or add columns differently; a column that only some files have is null for the
    others. ``names`` maps header names to others, in each file on its own. A file without one of the
    columns ``needed`` is an error. Typing is left to the caller. An unquoted empty field reads as null
    and a quoted empty field as the empty string, so text written as ``""`` comes back exactly as stored.
    ``malformed`` names a further column for the text of lines whose fields don't fit the header.
    """
    groups = []
    for paths in _files_by_header(spark, pattern).values():
        # Without pruning, a line is checked against its whole header, whichever columns are used later.
        reader = (spark.read.option("header", "true").option("sep", sep).option("inferSchema", "false")
                  .option("columnPruning", "false").option("multiLine", "false")
                  .option("nullValue", _NO_NULL_TEXT).option("mode", "PERMISSIVE"))
        header = reader.csv(paths[0]).columns
        own = [c if (names or {}).get(c, c) in header else (names or {}).get(c, c) for c in header]
        for missing in set(needed or []) - set(own):
            raise ValueError(f"{paths[0]} has no column {missing}")
        schema = T.StructType([T.StructField(c, T.StringType()) for c in own + [malformed] * bool(malformed)])
        if malformed:
            reader = reader.option("columnNameOfCorruptRecord", malformed)
        groups.append(reader.schema(schema).csv(paths))
    if not groups:
        raise ValueError(f"no lines in {pattern}")
    df = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), groups)
    if columns is not None:
        df = df.select([F.col(f"`{c}`").alias(c) for c in columns + [malformed] * bool(malformed)])
    return df


def write_text(lines: DataFrame | Column, path: str, shards: int | None = None,
               mode: str = "errorifexists", source: DataFrame | None = None) -> None:
    """Write a single string column as text lines; ``shards`` fixes the number of files."""
    df = source.select(lines.alias("value")) if isinstance(lines, Column) else lines
    if shards is not None:
        df = df.repartition(shards)
    df.write.mode(mode).option("lineSep", "\n").text(path)


def write_csv(df: DataFrame, path: str, header: bool = True, shards: int | None = None,
              mode: str = "errorifexists") -> None:
    """Write CSV with a header row, columns in DataFrame order."""
    if shards is not None:
        df = df.repartition(shards)
    df.write.mode(mode).option("header", str(header).lower()).csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    """Write Parquet, optionally partitioned into one folder per value of ``partition_by``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
