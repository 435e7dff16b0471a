"""The corpus operators applied to whole tables with production settings.

Every function takes a session and a folder of Parquet tables. Operators keep texts, spans and copies;
these results keep ids, sizes and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.decontamination import find_leaks
from tidewater.llm.divergence_rules import apply_rules
from tidewater.llm.hard_negatives import mine_hard_negatives, whole_components
from tidewater.llm.line_dedup import drop_repeated_lines
from tidewater.llm.main_text import extract_main_text
from tidewater.llm.mixing import mix_sources
from tidewater.llm.near_duplicates import find_near_duplicates
from tidewater.llm.phrases import mine_phrases
from tidewater.llm.quality_classifier import fit_quality, score_quality
from tidewater.llm.sharding import assign_shards
from tidewater.llm.tables import is_in_fold
from tidewater.llm.toxicity import fit_toxicity, score_toxicity
from tidewater.llm.url_filter import Rule, host_of, judge_urls

N_SHARDS = 40
#: Weights that sources get in turn, in the order of their names.
SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = (
    Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document, or place in it, has already."""
    return drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row per document and item."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def rendezvous_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document, by its key, and its shard if there were one more."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    sharded = assign_shards(docs, [1.0] * N_SHARDS, grown_weights=[1.0] * (N_SHARDS + 1))
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or else by its host's trust."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def source_weights(docs: DataFrame) -> DataFrame:
    """One row per source, null last, with the weights of ``SOURCE_WEIGHTS`` in turn."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return docs.select("source").distinct().select(
        "source", F.get(F.array(*[F.lit(w) for w in SOURCE_WEIGHTS]), place % len(SOURCE_WEIGHTS)).alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs, source_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, over two-word shingles."""
    return find_near_duplicates(_table(spark, folder, "documents"), shingle_words=2)


def divergence_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether it is near enough to its language to be kept."""
    judged = apply_rules(_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "character_distance", "word_distance")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labelled ones."""
    docs, held_out = _table(spark, folder, "documents").select("doc_id", "text"), is_in_fold(F.col("doc_id"), 3, 1)
    model = fit_quality(docs, _table(spark, folder, "labels").filter(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones."""
    docs, held_out = _table(spark, folder, "documents").select("doc_id", "text"), is_in_fold(F.col("doc_id"), 4, 2)
    model = fit_toxicity(docs, _table(spark, folder, "labels").filter(~held_out))
    return score_toxicity(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 firmest phrases of every language."""
    return mine_phrases(_table(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, folder, "pages"), host_of(F.col("url")), ["page_id", "url"])


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Near vectors of other labels for one row in a hundred; some labels are moved on by one first."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), label.alias("label"), whole_components(F.col("embedding"), 256).alias("vector"))
    return mine_hard_negatives(vectors, F.col("id") % 100 == 0)
