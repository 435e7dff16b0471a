"""From raw documents to training shards, in five stages that each read what the last one wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.decontamination import drop_leaks
from tidewater.llm.mixing import mix_documents
from tidewater.llm.near_duplicates import drop_near_duplicates
from tidewater.llm.quality_classifier import fit_quality, keep_quality
from tidewater.llm.queries import N_SHARDS, source_weights
from tidewater.llm.sharding import assign_shards
from tidewater.llm.tables import settled, working_tables


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a rule ensemble, learnt from the labels, scores at a half or more."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return keep_quality(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target asks; a document may be repeated or left out."""
    return mix_documents(docs, source_weights(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every row with its shard and its place there."""
    return assign_shards(docs, [1.0] * N_SHARDS)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written as Parquet and read again.

    Once a stage is written, what it was made from is deleted; only the last one's rows stay.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with working_tables(spark) as delete_earlier:
        for name, stage in STAGES:
            docs = settled(stage(spark, docs, sf_dir), name.replace(" ", "-"))
            delete_earlier()
    return docs
